-- levenshtein counts bytes here, so each pair's characters are first mapped to single bytes.
WITH RECURSIVE sightings AS (
    SELECT DISTINCT member_id,
           regexp_replace(trim(lower(a.member_address), ' '), ' +', ' ', 'g') AS address,
           regexp_extract_all(
               regexp_replace(trim(lower(member_name), ' '), ' +', ' ', 'g'), '(?s).') AS letters
    FROM (
        SELECT member_id, member_address FROM members
        UNION SELECT member_id, member_address FROM address_changes
    ) a JOIN members USING (member_id)
),
neighbours AS (
    SELECT a.member_id AS here, b.member_id AS there, a.letters AS x, b.letters AS y,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM sightings a JOIN sightings b USING (address)
    WHERE address <> '' AND len(a.letters) > 0 AND len(b.letters) > 0
),
links AS MATERIALIZED (
    SELECT here, there FROM neighbours
    WHERE levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
                      array_to_string([chr(list_position(alphabet, c)) FOR c IN y], '')) <= 1
),
reach(member_id, other) AS (
    SELECT member_id, member_id FROM members
    UNION
    SELECT member_id, there FROM reach JOIN links ON here = other
)
SELECT member_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY member_id
