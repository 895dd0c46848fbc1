"""Management hierarchies stored as (id, parent id) rows.

``resolve_paths`` finds, for every node, the path from its root down to it by pointer
doubling: each round joins every unresolved node with the state of its current ancestor
pointer and jumps over that ancestor's whole known segment, so a chain of depth d is
resolved in about log2(d) joins rather than d recursive steps. Nodes whose walk reaches
a parent id that is no node are cut off by a missing manager; nodes whose path repeats an
id sit in or below a loop. Each round checkpoints only the nodes still walking, which
cuts the lineage; finished nodes are written once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keelson.session import shared_dir

REACHABLE, LOOP, MISSING = "reachable", "loop", "missing manager"
ACTIVE = "active"
CHAIN_SEPARATOR = " -> "


def resolve_paths(nodes: DataFrame, id_col: str = "employee_id", parent_col: str = "manager_id",
                  label_col: str | None = "name", max_rounds: int = 64) -> DataFrame:
    """Per node: ``status`` (reachable, loop, missing manager), ``path`` (ids root..node)
    and ``chain`` (labels root..node joined by `` -> ``, NULL if any label is NULL).

    ``nodes`` must hold each id once. Without a ``label_col`` every chain is NULL, which
    spares the rounds from carrying the labels.
    """
    state = nodes.select(
        F.col(id_col).alias("id"),
        F.col(parent_col).alias("anc"),
        F.array(F.col(id_col)).alias("path"),
        (F.col(label_col) if label_col else F.lit(None).cast("string")).alias("chain"),
        F.when(F.col(parent_col).isNull(), F.lit(REACHABLE)).otherwise(F.lit(ACTIVE)).alias("status"),
    )
    shared_dir(nodes.sparkSession)  # sets the checkpoint folder where none is set
    state = _loop_check(state).checkpoint(eager=True)
    # Finished nodes are set aside once; each round rewrites only the nodes still walking.
    finished = [state.where(F.col("status") != ACTIVE)]
    active = state.where(F.col("status") == ACTIVE)
    for _ in range(max_rounds):
        known = reduce(DataFrame.unionByName, finished + [active])
        walking = Observation()
        jumped = (_jump(active, known).observe(walking, F.count_if(F.col("status") == ACTIVE).alias("nodes"))
                  .checkpoint(eager=True))
        finished.append(jumped.where(F.col("status") != ACTIVE))
        active = jumped.where(F.col("status") == ACTIVE)
        if not walking.get.get("nodes"):  # no figure: there was no row to count
            break
    else:
        raise RuntimeError("hierarchy did not resolve; raise max_rounds")
    return (reduce(DataFrame.unionByName, finished)
            .select(F.col("id").alias(id_col), "status", "path", "chain"))


def _loop_check(state: DataFrame) -> DataFrame:
    repeated = F.size(F.array_distinct("path")) < F.size("path")
    return state.withColumn("status", F.when((F.col("status") == ACTIVE) & repeated, F.lit(LOOP))
                            .otherwise(F.col("status")))


def _jump(active: DataFrame, known: DataFrame) -> DataFrame:
    """Every active node jumps over the known segment of its current ancestor."""
    above = known.select(F.col("id").alias("t_id"), F.col("anc").alias("t_anc"),
                         F.col("path").alias("t_path"), F.col("chain").alias("t_chain"),
                         F.col("status").alias("t_status"))
    j = active.join(above, F.col("anc") == F.col("t_id"), "left")
    found = F.col("t_id").isNotNull()
    jumped = j.select(
        "id",
        F.when(found, F.col("t_anc")).otherwise(F.col("anc")).alias("anc"),
        F.when(found, F.concat("t_path", "path")).otherwise(F.col("path")).alias("path"),
        F.when(found, F.concat("t_chain", F.lit(CHAIN_SEPARATOR), "chain"))
        .otherwise(F.col("chain")).alias("chain"),
        F.when(~found, F.lit(MISSING))
        .when(F.col("t_status") == ACTIVE, F.lit(ACTIVE))
        .otherwise(F.col("t_status")).alias("status"),
    )
    return _loop_check(jumped)


def rollup(paths: DataFrame, nodes: DataFrame, id_col: str = "employee_id",
           parent_col: str = "manager_id", value_col: str = "salary") -> DataFrame:
    """For every reachable node: level, direct and total reports, and the sum of ``value_col``
    over everyone below it.

    Every reachable node credits its value to each ancestor on its path, so the work is
    the total path length; the credits are summed per ancestor with partial aggregation.
    """
    reach = paths.where(F.col("status") == REACHABLE)
    values = nodes.select(F.col(id_col).alias("_id"), F.col(value_col).alias("_v"))
    credits = (reach.join(values, reach[id_col] == values["_id"])
               .select(F.explode(F.slice("path", 1, F.size("path") - 1)).alias("_anc"), "_v"))
    below = credits.groupBy("_anc").agg(F.count(F.lit(1)).alias("total_reports"),
                                       F.sum("_v").alias("reports_payroll"))
    direct = (nodes.where(F.col(parent_col).isNotNull())
              .groupBy(F.col(parent_col).alias("_mgr")).agg(F.count(F.lit(1)).alias("direct_reports")))
    out = (reach.select(id_col, F.size("path").cast("int").alias("level"))
           .join(below, F.col(id_col) == F.col("_anc"), "left")
           .join(direct, F.col(id_col) == F.col("_mgr"), "left"))
    return out.select(
        id_col, "level",
        F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
        F.coalesce("total_reports", F.lit(0)).cast("bigint").alias("total_reports"),
        F.coalesce("reports_payroll", F.lit(0)).cast("decimal(20,2)").alias("reports_payroll"))
