-- The characters that count as white space, as one string.
SELECT string_agg(chr(c::INTEGER), '') AS chars
FROM unnest(range(9, 14) || [32, 133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288]) AS t(c)
