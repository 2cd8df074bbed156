"""Query plans for the spatial distribution of defects on the board."""

from pyspark.sql import DataFrame, SparkSession

from boardpulse.operators import positions, sketches
from boardpulse.plans import sql
from boardpulse.sources.dataset import Dataset

_PLACED = f"placed AS (SELECT * FROM fault_parts JOIN machines USING (machine_id) WHERE {sql.ON_GRID})"


def cell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports for every cell of each machine's board grid."""
    data = Dataset(spark, data_dir)
    return positions.build_heatmap(data.reports(), data.machines())


CELL_HEATMAP_SQL = """
WITH counts AS (SELECT machine_id, pos_x, pos_y, failure_id, count(*) AS n FROM fault_parts GROUP BY ALL)
SELECT machine_id, pos_x, pos_y, CAST(coalesce(sum(n), 0) AS BIGINT) AS cnt, count(n) AS failure_cnt,
       first(failure_id ORDER BY n DESC, failure_id) AS top_failure_id
FROM (SELECT *, unnest(range(max_y)) AS pos_y FROM (SELECT *, unnest(range(max_x)) AS pos_x FROM machines))
LEFT JOIN counts USING (machine_id, pos_x, pos_y)
GROUP BY ALL
"""


def cell_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas where defect density is well above the board average, per machine and failure type."""
    data = Dataset(spark, data_dir)
    return positions.find_hotspots(data.reports(), data.machines())


CELL_HOTSPOTS_SQL = f"""
WITH {_PLACED},
spread AS (
    SELECT machine_id, failure_id, p.pos_x + dx AS pos_x, p.pos_y + dy AS pos_y, max_x, max_y, total, dx, dy
    FROM (SELECT *, count(*) OVER (PARTITION BY machine_id, failure_id) AS total FROM placed) p,
         range(-1, 2) x(dx), range(-1, 2) y(dy)
),
blocks AS (
    SELECT machine_id, failure_id, pos_x, pos_y, max_x * max_y AS board,
           total * (least(pos_x + 2, max_x) - greatest(pos_x - 1, 0))
                 * (least(pos_y + 2, max_y) - greatest(pos_y - 1, 0)) AS due,
           count(*) FILTER (dx = 0 AND dy = 0) AS cnt, count(*) AS block_cnt
    FROM spread WHERE {sql.ON_GRID} GROUP BY ALL
)
SELECT machine_id, failure_id, pos_x, pos_y, cnt, block_cnt, due / board AS expected
FROM blocks WHERE block_cnt >= 10 AND block_cnt * board >= 3 * due
"""


def failure_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each failure type's distribution over board zones, normalized for grid size."""
    data = Dataset(spark, data_dir)
    return positions.compute_zone_profile(data.reports(), data.machines())


FAILURE_ZONE_PROFILE_SQL = f"""
WITH {_PLACED},
zones AS (
    SELECT failure_id, 4 * pos_x // max_x AS zone_x, 4 * pos_y // max_y AS zone_y, count(*) AS cnt
    FROM placed GROUP BY ALL
)
SELECT *, cnt / sum(cnt) OVER (PARTITION BY failure_id) AS share,
       share / (sum(cnt) OVER (PARTITION BY zone_x, zone_y) / sum(cnt) OVER ()) AS lift
FROM zones
"""


def defect_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-count cells into connected components, so a defect such as a scratch forms one region."""
    data = Dataset(spark, data_dir)
    return positions.find_hotspot_regions(data.reports(), data.machines())


DEFECT_REGIONS_SQL = f"""
WITH RECURSIVE {_PLACED},
hot AS (
    SELECT machine_id, pos_x, pos_y, cnt
    FROM (SELECT machine_id, pos_x, pos_y, max_x * max_y AS board, count(*) AS cnt FROM placed GROUP BY ALL)
    QUALIFY cnt >= 3 AND cnt * board >= 2 * sum(cnt) OVER (PARTITION BY machine_id)
),
reached AS (
    SELECT machine_id, pos_x, pos_y, cnt, pos_x AS x, pos_y AS y, cnt AS n FROM hot
    UNION
    SELECT r.machine_id, r.pos_x, r.pos_y, r.cnt, h.pos_x, h.pos_y, h.cnt
    FROM reached r JOIN hot h ON h.machine_id = r.machine_id AND abs(h.pos_x - r.x) <= 1 AND abs(h.pos_y - r.y) <= 1
)
SELECT machine_id, pos_x, pos_y, cnt, min(x) AS region_x, first(y ORDER BY x, y) AS region_y,
       count(*) AS region_cells, CAST(sum(n) AS BIGINT) AS region_cnt
FROM reached GROUP BY ALL
"""


def affected_cells_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct machine cells affected by each failure type per day, per week and overall."""
    return sketches.estimate_affected_cells(Dataset(spark, data_dir).reports())


def frequent_spots_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: (machine, failure, cell) combinations that each account for at least 0.1% of reports."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).reports())


FREQUENT_SPOTS_APPROX_SQL = """
SELECT machine_id, failure_id, pos_x, pos_y, count(*) AS cnt_est
FROM fault_parts GROUP BY ALL HAVING cnt_est * 1000 >= (SELECT count(*) FROM fault_parts)
"""
