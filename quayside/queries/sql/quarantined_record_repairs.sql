WITH choices AS (
    SELECT *, len(fields) - len(header) AS n_surplus, unnest(range(1, len(header) + 2)) AS place
    FROM $extract_records
    WHERE len(fields) > len(header)
), mended AS (
    SELECT *, fields[1:place - 1] || [array_to_string(fields[place:place + n_surplus], ';')]
                  || fields[place + n_surplus + 1:] AS parts
    FROM choices
), with_cells AS (
    SELECT *, [if(cell IN $markers, NULL, cell)
               FOR cell IN [parts[list_position(header, name)] FOR name IN $headers]] AS c
    FROM mended
), readings AS (
    SELECT file_id, row_no, n_surplus, header, c, max(place) AS place FROM with_cells GROUP BY ALL
), all_cells AS (
    SELECT file_id, row_no, place, unnest(c) AS value, unnest($headers) AS name
    FROM (SELECT file_id, row_no, place, c FROM readings
          UNION ALL SELECT file_id, row_no, NULL, [$cells] FROM $ingest_extracts)
), shapes AS (
    SELECT *, coalesce(value, '').regexp_replace('\p{L}+', 'a', 'g')
                  .regexp_replace('[0-9]+', '9', 'g').regexp_replace('[ ;]+', ' ', 'g') AS shape
    FROM all_cells
), weights AS (
    SELECT name, shape, length(bin(count(*))) AS weight FROM shapes WHERE place IS NULL GROUP BY ALL
), scores AS (
    SELECT file_id, row_no, place, coalesce(sum(weight), 0)::BIGINT AS score
    FROM shapes LEFT JOIN weights USING (name, shape)
    WHERE place IS NOT NULL
    GROUP BY ALL
)
FROM (SELECT file_id, row_no, n_surplus, header[place], score - lead(score) OVER best_first,
             c[1], c[2], c[3], c[4], c[5], c[6], c[7], c[8], c[9], c[10], c[11], c[12], c[13],
             c[14], c[15], c[16], c[17]
      FROM readings JOIN scores USING (file_id, row_no, place)
      WINDOW best_first AS (PARTITION BY file_id, row_no ORDER BY score DESC, place DESC)
      QUALIFY row_number() OVER best_first = 1
) AS named (file_id, row_no, n_surplus, joined_column, margin, $cells)
