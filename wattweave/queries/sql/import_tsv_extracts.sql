WITH files AS (
    SELECT *,
           [string_split(regexp_replace(line, '\r$', ''), chr(9)) FOR line IN string_split(file_text, chr(10))] AS lines
    FROM extract_files
), lines AS (
    SELECT site_id, written_at, file_id, lines[1] AS header,
           unnest(lines) AS cells, generate_subscripts(lines, 1) AS line_no
    FROM files
), named AS (
    SELECT site_id, (written_at, file_id, line_no) AS age,
           cells[list_position(header, 'time')] AS clock,
           [coalesce(cells[list_position(header, field)], '')
            FOR field IN ['watt', 'kwh_total_in', 'kwh_total_out']] AS measures
    FROM lines
    WHERE line_no > 1 AND len(cells) = len(header)
)
SELECT site_id, timezone('UTC', try_strptime(clock, '%Y-%m-%dT%H:%M:%SZ')) AS ts,
       arg_max(try_cast(measures[1] AS DOUBLE), age) AS watt,
       arg_max(try_cast(measures[2] AS DOUBLE), age) AS kwh_total_in,
       arg_max(try_cast(measures[3] AS DOUBLE), age) AS kwh_total_out,
       count(*) AS n_lines
FROM named
WHERE regexp_full_match(clock, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND ts IS NOT NULL
  AND list_bool_and([regexp_full_match(measure, '(-?\d+(\.\d+)?)?') FOR measure IN measures])
GROUP BY ALL
