"""DuckDB reference queries for the image publishing jobs."""

_PACK_RECORDS = """
placed AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY image_id) - 1 AS place FROM records)
SELECT file_name, place // 100 AS batch_no, count(*)::INT AS n_rows, min(image_id) AS first_image_id,
       count(*) >= 99 AS published,
       '{' || string_agg('"' || place % 100 || '":' || record, ',' ORDER BY place) || '}' AS payload
FROM placed GROUP BY ALL
"""

PUBLISH_FLAT_IMAGES = f"""
WITH widths AS (
    SELECT file_name, arg_min(len(pixels), image_id) AS width FROM flat_images WHERE len(pixels) > 0 GROUP BY ALL),
members AS (
    SELECT *, list_transform(
        range(width), lambda i: '"feature' || i || '":' || coalesce(pixels[i + 1]::VARCHAR, 'null')) AS fields
    FROM flat_images JOIN widths USING (file_name) WHERE label IS NOT NULL AND len(pixels) >= width),
records AS (SELECT *, '{{' || array_to_string(fields, ',') || ',"label":' || label || '}}' AS record FROM members),
{_PACK_RECORDS}"""

PUBLISH_NESTED_IMAGES = f"""
WITH records AS (
    SELECT *, json_object('img', img, 'label', label)::VARCHAR AS record
    FROM nested_images WHERE img IS NOT NULL AND label IS NOT NULL),
{_PACK_RECORDS}"""
