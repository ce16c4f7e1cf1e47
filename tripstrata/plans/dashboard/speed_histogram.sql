WITH speeds AS (
    SELECT speed, min(speed) OVER () AS low, max(speed) OVER () AS high
    FROM ({{shown_points}})
    WHERE isfinite(speed)
), counts AS (
    SELECT if(low = high, 0, least(29, floor((speed - low) / (high - low) * 30)))::INT AS bin,
           low, high, count(*) AS record_count
    FROM speeds
    GROUP BY ALL
)
SELECT bin, low + bin * (high - low) / 30 AS bin_start, low + (bin + 1) * (high - low) / 30 AS bin_end, record_count
FROM counts
