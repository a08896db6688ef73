"""Page paths, hops and one-hop conversion along a target page flow.

Within a session, actions are ordered by ``action_time`` and then
``page_id``; actions equal in both are interchangeable.  Sessions are short
(their actions are bounded by the site), so the per-session windows here sort
small groups; the hot user is spread over thousands of sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _order():
    """Within a session: action time, then page."""
    return [F.col("action_time"), F.col("page_id")]


def page_transitions(actions: DataFrame, *extra_keys: str) -> DataFrame:
    """One row per action that has a successor: (session, seq, from_page, to_page).

    ``extra_keys`` (for example ``date``) split sessions further so hops are
    only formed inside each part.
    """
    keys = ["session_id", *extra_keys]
    w = Window.partitionBy(*keys).orderBy(*_order())
    paired = actions.select(
        *keys,
        F.row_number().over(w).alias("seq"),
        F.col("page_id").alias("from_page"),
        F.lead("page_id").over(w).alias("to_page"),
    )
    return paired.where(F.col("to_page").isNotNull()).select(*keys, "seq", "from_page", "to_page")


def flow_counts(actions: DataFrame, flow, *group_cols: str) -> DataFrame:
    """Entry-page views and the hop count of every step of the path, in one pass.

    Each action is paired with the next one of its session by a window; one
    aggregate then counts the actions on the first page and, per step, the
    pairs equal to that step.  Without ``group_cols`` this is one row; with
    them (such as ``date``), one row per group holding an action, and hops
    only pair actions of the same group.
    """
    flow = [int(p) for p in flow]
    keys = ["session_id", *group_cols]
    w = Window.partitionBy(*keys).orderBy(*_order())
    paired = actions.select(
        *group_cols, F.col("page_id").alias("from_page"), F.lead("page_id").over(w).alias("to_page")
    )
    return _count_steps(paired, flow, *group_cols)


def _count_steps(paired: DataFrame, flow: list[int], *group_cols: str) -> DataFrame:
    """Entry-page views and hops per step of ``flow``, from (from_page, to_page) rows."""
    aggs = [F.count_if(F.col("from_page") == flow[0]).alias("views")]
    for i in range(len(flow) - 1):
        hop = (F.col("from_page") == flow[i]) & (F.col("to_page") == flow[i + 1])
        aggs.append(F.count_if(hop).alias(f"hop_{i + 1}"))
    return paired.groupBy(*group_cols).agg(*aggs) if group_cols else paired.agg(*aggs)


def _step_rows(flow):
    """The path's steps as one array of (step, from, to, hops, denominator) structs."""
    flow = [int(p) for p in flow]
    return F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(flow[i]).cast("bigint").alias("from_page"),
                F.lit(flow[i + 1]).cast("bigint").alias("to_page"),
                F.col(f"hop_{i + 1}").alias("hop_count"),
                (F.col("views") if i == 0 else F.col(f"hop_{i}")).alias("denominator"),
            )
            for i in range(len(flow) - 1)
        ]
    )


def page_hop_counts(actions: DataFrame, flow) -> DataFrame:
    """Hops matching each adjacent pair of the path, 0 when none."""
    counts = flow_counts(actions, flow)
    return counts.select(F.inline(_step_rows(flow))).select("step", "from_page", "to_page", "hop_count")


def entry_page_views(actions: DataFrame, flow) -> DataFrame:
    """Actions (not sessions) on the first page of the path, as one row."""
    first = int(list(flow)[0])
    return actions.agg(F.count_if(F.col("page_id") == first).alias("view_count")).select(
        F.lit(first).cast("bigint").alias("page_id"), "view_count"
    )


def _split_name():
    return F.concat_ws("_", F.col("from_page").cast("string"), F.col("to_page").cast("string"))


def _ratio():
    return F.try_divide(F.col("hop_count").cast("double"), F.nullif(F.col("denominator"), F.lit(0)))


def page_split_ratio(actions: DataFrame, flow, task_id: str | None = None) -> DataFrame:
    """One-hop conversion along the path: step 1 is hops over entry-page
    views, each later step hops over the previous step's hops; a zero
    denominator gives NULL and nothing is rounded.

    One shuffle (the session window) and one global aggregate; the steps are
    then unpacked from that single row.
    """
    steps = flow_counts(actions, flow).select(F.inline(_step_rows(flow)))
    out = steps.select(_split_name().alias("page_split"), _ratio().alias("ratio"))
    if task_id is None:
        return out
    return out.select(F.lit(task_id).alias("task_id"), "page_split", "ratio")


def page_split_ratio_by_day(actions: DataFrame, flow) -> DataFrame:
    """The same conversion per action date: hops only join actions of one
    date, and every day holding an action gets all steps."""
    steps = flow_counts(actions, flow, "date").select("date", F.inline(_step_rows(flow)))
    return steps.select(F.col("date").alias("day"), _split_name().alias("page_split"), _ratio().alias("ratio"))


def page_transition_matrix(transitions: DataFrame) -> DataFrame:
    """Every (from_page, to_page) hop count and its share of the hops leaving from_page."""
    counts = transitions.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("hop_count"))
    out_total = F.sum("hop_count").over(Window.partitionBy("from_page"))
    return counts.select("from_page", "to_page", "hop_count", (F.col("hop_count") / out_total).alias("share"))


def landing_page_counts(actions: DataFrame) -> DataFrame:
    """Sessions by the page of their first action (a min over (time, page), no window)."""
    first = actions.groupBy("session_id").agg(F.min(F.struct(*_order())).alias("_first"))
    return first.groupBy(F.col("_first.page_id").alias("page_id")).agg(F.count(F.lit(1)).alias("session_count"))


def exit_page_rates(actions: DataFrame) -> DataFrame:
    """Per page: views, sessions ending on it and their ratio.

    One pass: a session window marks each session's last action, and one
    aggregate per page counts views and exits together.
    """
    w = Window.partitionBy("session_id").orderBy(*_order())
    marked = actions.select("page_id", F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    counts = marked.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("view_count"), F.count_if("_last").alias("exit_count")
    )
    return counts.select(
        "page_id", "view_count", "exit_count", (F.col("exit_count") / F.col("view_count")).alias("exit_rate")
    )


def session_page_paths(actions: DataFrame) -> DataFrame:
    """The page of every action of each session, in time order."""
    paths = actions.groupBy("session_id").agg(F.array_sort(F.collect_list(F.struct(*_order()))).alias("_steps"))
    return paths.select(
        "session_id",
        F.transform("_steps", lambda s: s["page_id"]).alias("pages"),
        F.size("_steps").alias("path_length"),
    )


def page_split_ratio_by_area(actions: DataFrame, cities: DataFrame, flow) -> DataFrame:
    """Conversion along the path per area of the city in which each hop starts.

    Hops are formed over whole sessions; actions equal in time and page are ordered
    by city.  Actions of unknown cities keep their place but count for no area.
    Hops are counted per city before the cities are looked up.
    """
    flow = [int(p) for p in flow]
    w = Window.partitionBy("session_id").orderBy(*_order(), F.asc_nulls_first("city_id"))
    paired = actions.select(
        "city_id", F.col("page_id").alias("from_page"), F.lead("page_id").over(w).alias("to_page")
    )
    per_city = _count_steps(paired, flow, "city_id").join(cities.select("city_id", "area"), "city_id")
    counts = ["views", *(f"hop_{i}" for i in range(1, len(flow)))]
    per_area = per_city.groupBy("area").agg(*(F.sum(c).alias(c) for c in counts))
    return per_area.select("area", F.inline(_step_rows(flow))).select(
        "area", _split_name().alias("page_split"), _ratio().alias("ratio")
    )
