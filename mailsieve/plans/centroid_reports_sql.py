"""DuckDB reference queries for the centroid file and clustering log jobs."""

from mailsieve.plans.shared_sql import (
    NUMBER_PATTERN,
    WHITE_SPACE,
    WHITE_SPACE_PATTERN,
    all_elements_match_sql,
)

_IS_FINITE = (
    f"regexp_full_match(v, '{NUMBER_PATTERN}') AND isfinite(try_cast(v AS DOUBLE))"
)

_SNAPSHOTS = rf"""
files AS (
    SELECT *, try_cast(regexp_extract(file_path, '^clusters/batch([0-9]+)_kmeans\.txt$', 1) AS BIGINT) AS batch_no,
           regexp_split_to_array(trim(content, {WHITE_SPACE}), '{WHITE_SPACE_PATTERN}+') AS cells
    FROM centroid_files),
snapshots AS (
    SELECT experiment_id, batch_no, snapshot_id, list_transform(cells, lambda v: try_cast(v AS DOUBLE)) AS numbers
    FROM files WHERE batch_no IS NOT NULL AND {all_elements_match_sql("cells", 20, _IS_FINITE)}
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY experiment_id, batch_no)),
coordinates AS (
    SELECT experiment_id, batch_no, (place // 10)::INT AS cluster_no, (place % 10)::INT AS dim, snapshot_id, centre
    FROM (SELECT *, unnest(range(20)) AS place, unnest(numbers) AS centre FROM snapshots))"""

_ACCURACIES = f"""
lines AS (
    SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY line_no) - 1 AS batch_no,
           list_transform(string_split(log_line, ','), lambda cell: trim(cell, {WHITE_SPACE})) AS cells
    FROM (SELECT DISTINCT * FROM metric_logs)
    WHERE file_path = 'clusters/kmeans.csv' AND trim(log_line, {WHITE_SPACE}) <> ''),
accuracies AS (
    SELECT experiment_id, batch_no, CASE WHEN {_IS_FINITE} THEN try_cast(v AS DOUBLE) END AS accuracy
    FROM (SELECT line.*, line.cells[list_position(head.cells, 'acc')] AS v
          FROM lines line JOIN lines head USING (experiment_id) WHERE head.batch_no = 0 AND line.batch_no > 0))"""

IMPORT_CENTROID_FILES = f"WITH {_SNAPSHOTS} SELECT * FROM coordinates"

CLUSTERING_ACCURACY_SERIES = f"""
WITH {_ACCURACIES}
SELECT experiment_id, batch_no - 1 AS position, accuracy FROM accuracies
"""

CLUSTERING_RUN_REPORT = f"""
WITH {_SNAPSHOTS}, {_ACCURACIES}
SELECT experiment_id, batch_no, dim, numbers[dim + 1] AS centre_0, numbers[dim + 11] AS centre_1, accuracy
FROM (SELECT *, unnest(range(10))::INT AS dim FROM snapshots FULL JOIN accuracies USING (experiment_id, batch_no))
"""

CENTROIDS_SIDE_BY_SIDE = f"""
WITH {_SNAPSHOTS}
SELECT experiment_id, cluster_no, dim, max(centre) FILTER (batch_no = 1) AS batch_1,
       max(centre) FILTER (batch_no = 2) AS batch_2, max(centre) FILTER (batch_no = 3) AS batch_3
FROM coordinates WHERE batch_no IN (1, 2, 3) GROUP BY ALL
"""

CENTROID_DRIFT = f"""
WITH {_SNAPSHOTS}
SELECT experiment_id, batch_no, list_distance(numbers[1:10], numbers[11:20]) AS separation,
       lag(batch_no) OVER in_order AS previous_batch_no,
       list_distance(numbers[1:10], lag(numbers[1:10]) OVER in_order) AS shift_0,
       list_distance(numbers[11:20], lag(numbers[11:20]) OVER in_order) AS shift_1
FROM snapshots WINDOW in_order AS (PARTITION BY experiment_id ORDER BY batch_no)
"""
