-- uses: fan_overlaps
SELECT movie_id, CAST(row_number() OVER closest AS INTEGER) AS place, other_id AS similar_id,
       shared_fans, similarity
FROM fan_overlaps
WINDOW closest AS (PARTITION BY movie_id ORDER BY similarity DESC, shared_fans DESC, other_id)
QUALIFY place <= 10
