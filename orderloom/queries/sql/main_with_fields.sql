-- The main rows with a map of their payload's fields. Nested values count as null, and of
-- several members with one name the last counts.
SELECT * EXCLUDE (names, members),
       map_from_entries([
           {'key': names[i],
            'value': CASE WHEN json_type(members[i]) NOT IN ('OBJECT', 'ARRAY') THEN members[i] ->> '$' END}
           FOR i IN generate_series(1, len(names)) IF NOT list_contains(names[i + 1:], names[i])
       ]) AS fields
FROM (SELECT *, json_keys(try_cast(raw_payload AS JSON)) AS names,
             json_extract(try_cast(raw_payload AS JSON), '$.*') AS members
      FROM main_rows)
