-- Each map point with its post, its region and its position on the unit sphere.
-- uses: heat_points
SELECT h.*, author, utc, week, is_high_risk, full_address,
    [trim(p, ' ') FOR p IN string_split(full_address, ',') IF NOT regexp_full_match(p, ' *[0-9]* *')] AS parts,
    coalesce(parts[-1], '(none)') AS country,
    coalesce(parts[-2], '(none)') AS region,
    [
        cos(radians(h.latitude)) * cos(radians(h.longitude)),
        cos(radians(h.latitude)) * sin(radians(h.longitude)),
        sin(radians(h.latitude))
    ] AS direction
FROM heat_points h JOIN post_texts USING (row_id) JOIN geocodes USING (location)
