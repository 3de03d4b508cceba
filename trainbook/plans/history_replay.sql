-- Replaying every run in order gives the one-pass plan history.
-- needs: plan_history
SELECT * FROM plan_history
