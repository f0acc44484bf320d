"""Count transitions between project pages and how often they match the served recommendations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, lead, try_divide, unix_micros

from covisit.functions.ids import ITEM_COLUMNS, unpack_item_key, item_key
from covisit.operators.skew import salted_join
from covisit.operators.store import readable_lists
from covisit.scratch import materialize

MAX_VIEW_GAP = timedelta(minutes=30)

# Period length, in maximum gaps. Partitioning by user and period spreads a crawler's views over many tasks.
_GAPS_PER_PERIOD = 4


def count_transitions(views: DataFrame, max_gap: timedelta = MAX_VIEW_GAP) -> DataFrame:
    """Count how often users went directly from each item to `(next_city, next_project)`, as `n_moves`.

    Views are ordered by `event_time`, then by item. Views with a null time are dropped, and duplicates have no effect.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    period_micros = _GAPS_PER_PERIOD * gap_micros
    # Replicate views at the start of a period into the previous one, where they can only end a transition.
    replicate_expr = f"explode(if(pmod(time, {period_micros}) <= {gap_micros}, array(false, true), array(false))) AS is_guest"
    window = Window.partitionBy("user_id", "period").orderBy("time", "item")
    return (
        views.filter("event_time IS NOT NULL")
        .select("user_id", unix_micros("event_time").alias("time"), item_key())
        .selectExpr("*", replicate_expr)
        .withColumn(
            "period",
            expr(
                f"(time - pmod(time, {period_micros})) DIV {period_micros} - int(is_guest)"
            ),
        )
        .withColumns(
            {
                "next_time": lead("time").over(window),
                "next_item": lead("item").over(window),
            }
        )
        .filter(
            f"NOT is_guest AND next_item != item AND next_time - time <= {gap_micros}"
        )
        .groupBy("item", "next_item")
        .agg(count("*").alias("n_moves"))
        .select(*unpack_item_key(), *unpack_item_key("next_item", "next_{}"), "n_moves")
    )


def count_transition_hits(transitions: DataFrame, store: DataFrame) -> DataFrame:
    """Per source city, count the `transitions` that had a list, matched any entry, and matched the first entry."""
    matches_next_item = (
        "e -> e.rec_city = next_city AND e.rec_project = string(next_project)"
    )
    conditions = {
        "n_moves": "true",
        "n_covered": "size(entries) > 0",
        "n_followed": f"exists(entries, {matches_next_item})",
        "n_first": f"exists(slice(entries, 1, 1), {matches_next_item})",
    }
    return (
        salted_join(
            materialize(transitions, "moves"),
            materialize(readable_lists(store), "served-lists"),
            ITEM_COLUMNS,
            "left",
        )
        .groupBy("city")
        .agg(
            *(
                expr(f"sum(if({condition}, n_moves, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .withColumn("follow_rate", try_divide("n_followed", "n_covered"))
    )
