SELECT file_id, position - 1 AS line_no,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: nullif(if(regexp_full_match(f, '"(?:[^"]|"")*"'),
               replace(f[2:-2], '""', '"'), f), '')) AS fields
FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS position
      FROM (SELECT file_id,
                   list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''),
                       '\r?\n'), lambda line: line <> '') AS lines
            FROM csv_files))
