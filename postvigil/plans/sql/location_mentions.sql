-- uses: name_matches
SELECT row_id, pos, alias AS location, kind
FROM name_matches m
WHERE kind IN ('GPE', 'LOC') AND NOT EXISTS (
    FROM name_matches o
    WHERE o.row_id = m.row_id AND o.pos <= m.pos AND o.last_pos >= m.last_pos AND o.alias <> m.alias
)
