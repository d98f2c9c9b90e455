"""Management chains of any depth, with the headcount and payroll below everyone.

Input: ``employees`` as in ``quarry.operators.staff``; ``mgr`` names the manager's ``eid``.

Each round doubles how far everyone looks up their chain, so a chain of n managers takes about
log2(n) rounds.  After a round with distance d, everyone knows the manager d steps up and the
sums over all people less than d steps below them.  People whose chain never ends belong to a
loop; they are told apart when a further round leaves as many people still climbing as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.staff import distinct_employees
from quarry.session import write_once


def _start(employees: DataFrame) -> DataFrame:
    """Everyone with the next person up (themselves without a manager) and the steps to there."""
    people = distinct_employees(employees, columns=["eid", "ename", "mgr", "sal"])
    managers = people.select(F.col("eid").alias("mgr"), F.lit(True).alias("present"))
    # People without a manager stay out of the join, where they would share one null key.
    led = people.filter("mgr IS NOT NULL").join(managers, "mgr", "left")
    found = F.coalesce("present", F.lit(False))
    nobody, none = F.lit(0).cast("long"), F.lit(0.0)
    columns = ["eid", "ename", F.col("sal").cast("double").alias("sal")]
    below = [nobody.alias("staff"), none.alias("staff_sal")]
    return (led.select(*columns, F.when(found, F.col("mgr")).otherwise(F.col("eid")).alias("up"),
                       found.cast("long").alias("steps"),
                       F.when(found, F.least("eid", "mgr")).otherwise(F.col("eid")).alias("least"), *below)
            .unionByName(people.filter("mgr IS NULL").select(
                *columns, F.col("eid").alias("up"), nobody.alias("steps"), F.col("eid").alias("least"), *below)))


def _double(state: DataFrame, distance: int) -> DataFrame:
    """Look twice as far up, and take over the sums of the people ``distance`` steps below."""
    climbing = F.col("steps") == distance
    lifted = (state.filter(climbing).groupBy(F.col("up").alias("eid"))
              .agg(F.sum(F.col("staff") + 1).alias("more"), F.sum(F.col("staff_sal") + F.col("sal")).alias("more_sal")))
    above = state.select(F.col("eid").alias("up"), F.col("up").alias("next_up"),
                         F.col("steps").alias("next_steps"), F.col("least").alias("next_least"))
    moved = (state.filter(climbing).join(above, "up")
             .select("eid", "ename", "sal", F.col("next_up").alias("up"),
                     (F.col("steps") + F.col("next_steps")).alias("steps"),
                     F.least("least", "next_least").alias("least"), "staff", "staff_sal"))
    return (moved.unionByName(state.filter(~climbing)).join(lifted, "eid", "left")
            .withColumn("staff", F.col("staff") + F.coalesce("more", F.lit(0)))
            .withColumn("staff_sal", F.col("staff_sal") + F.coalesce("more_sal", F.lit(0.0)))
            .drop("more", "more_sal"))


def _loop_totals(state: DataFrame, distance: int) -> DataFrame:
    """Headcount and payroll per person on a loop: everyone whose chain leads there, but themselves."""
    looped = state.filter(F.col("steps") == distance)
    on_loop = looped.select(F.col("up").alias("eid")).distinct()
    members = looped.join(on_loop, "eid").select("eid", "sal", F.col("least").alias("loop"))
    totals = (looped.join(members.select(F.col("eid").alias("up"), "loop"), "up").groupBy("loop")
              .agg(F.count(F.lit(1)).alias("people"), F.sum("sal").alias("payroll")))
    return members.join(totals, "loop").select(
        "eid", (F.col("people") - 1).alias("loop_staff"), (F.col("payroll") - F.col("sal")).alias("loop_sal"))


def org_chart(spark: SparkSession, employees: DataFrame, state_dir: str) -> DataFrame:
    """Per employee: eid, ename, level, top_eid, staff and staff_sal.

    ``level`` counts the managers up to ``top_eid``, the last one; both are null where the chain
    runs into a loop.  ``staff`` are all people below, each once, and ``staff_sal`` their pay.
    Finished rounds are kept under ``state_dir`` and resumed from there.
    """
    base = state_dir.rstrip("/")
    state = spark.read.parquet(write_once(_start(employees), f"{base}/distance=1"))
    distance, before = 1, -1
    climbing = state.filter("steps = 1").count()
    # Only loops are left once a round ends no chain; by then the distance must also span them.
    while climbing and (climbing != before or distance < climbing):
        state = spark.read.parquet(write_once(_double(state, distance), f"{base}/distance={2 * distance}"))
        distance, before = 2 * distance, climbing
        climbing = state.filter(F.col("steps") == distance).count()
    ends = F.col("steps") < distance if climbing else F.lit(True)
    chart = state.select("eid", "ename", F.when(ends, F.col("steps")).cast("int").alias("level"),
                         F.when(ends, F.col("up")).alias("top_eid"), "staff", "staff_sal")
    if not climbing:
        return chart
    return (chart.join(_loop_totals(state, distance), "eid", "left")
            .select("eid", "ename", "level", "top_eid", F.coalesce("loop_staff", "staff").alias("staff"),
                    F.coalesce("loop_sal", "staff_sal").alias("staff_sal")))


# DuckDB statement over the view ``employees``.
ORG_CHART_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT eid, ename, mgr, sal FROM employees),
up AS (SELECT a.eid, b.eid AS mgr FROM e a JOIN e b ON a.mgr = b.eid),
chain AS (SELECT eid, mgr AS above FROM up
          UNION SELECT chain.eid, up.mgr FROM chain JOIN up ON chain.above = up.eid),
looped AS (SELECT DISTINCT eid FROM chain WHERE above IN (SELECT eid FROM chain WHERE eid = above)),
tops AS (SELECT eid, count(*) AS level, max(above) FILTER (above NOT IN (SELECT eid FROM up)) AS top_eid
         FROM chain GROUP BY eid),
below AS (SELECT c.above AS eid, count(*) AS staff, sum(e.sal) AS staff_sal
          FROM chain c JOIN e ON e.eid = c.eid WHERE c.eid <> c.above GROUP BY c.above)
SELECT e.eid, e.ename,
       (CASE WHEN e.eid NOT IN (SELECT eid FROM looped) THEN coalesce(tops.level, 0) END)::INT AS level,
       CASE WHEN e.eid NOT IN (SELECT eid FROM looped) THEN coalesce(tops.top_eid, e.eid) END AS top_eid,
       coalesce(below.staff, 0)::BIGINT AS staff, coalesce(below.staff_sal, 0)::DOUBLE AS staff_sal
FROM e LEFT JOIN tops USING (eid) LEFT JOIN below USING (eid)
"""
