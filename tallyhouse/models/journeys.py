"""Removal-effect attribution using a Markov chain over complete customer journeys.

First-touch and last-touch attribution ignore intermediate sessions and non-converting users. This
model credits each channel with the share of first purchases that would be lost if it were removed.
"""

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.analyses.attribution import IS_TOUCH, SESSION_ORDER, aggregate_buyers
from tallyhouse.functions import mapped, named, ratio
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import with_global_row_number
from tallyhouse.sources.scratch import checkpoint

START, BOUGHT, LOST = "Start", "Bought", "Lost"


def compute_removal_effects(lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per channel with its removal effect and attributed revenue."""
    transitions = checkpoint(count_transitions(lines, sessions))
    # Safe to collect: the set of channels is fixed, so there are under 100 distinct transitions.
    counts = {(row.origin, row.destination): row.steps for row in transitions.collect()}
    channels = {origin for origin, _ in counts} - {START}
    removal_probs = {START: 0.0} | {
        ch: purchase_probability(counts, ch) for ch in channels
    }
    return (
        transitions.filter(f"origin <> '{START}'")
        .groupBy(*named(channel="origin"))
        .agg(*named(touches="sum(steps)", revenue="sum(revenue)"))
        .select(
            "*",
            *named(
                base_probability=f"double({purchase_probability(counts)})",
                probability_without=f"double({mapped('channel', removal_probs)})",
                removal_effect=f"1 - {ratio('probability_without', 'base_probability')}",
            ),
        )
        .selectExpr(
            "* EXCEPT (revenue)",
            f"sum(revenue) OVER () * {ratio('removal_effect', 'sum(removal_effect) OVER ()')}"
            " AS revenue_credited",
        )
    )


def count_transitions(lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count journey transitions from each `origin` to each `destination`.

    Transitions into Bought also carry the buyers' lifetime `revenue`. Sessions are numbered
    globally and self-joined to their successors, so no single task has to sort all sessions of a
    high-volume user such as a crawler.
    """
    touches = (
        lookup_join(
            sessions.filter("user_id IS NOT NULL"), aggregate_buyers(lines), "user_id"
        )
        .filter(f"first_order_date IS NULL OR {IS_TOUCH}")
        .selectExpr(
            "user_id", *SESSION_ORDER, "channel", "lifetime_net_revenue AS revenue"
        )
    )
    ordered = with_global_row_number(touches, ["user_id", *SESSION_ORDER], "position")
    successors = ordered.selectExpr(
        "user_id", "position - 1 AS position", "channel AS next"
    )
    return (
        ordered.join(successors, ["position", "user_id"], "full")
        .selectExpr(
            "revenue",
            f"coalesce(channel, '{START}') AS origin",
            f"coalesce(next, if(revenue IS NULL, '{LOST}', '{BOUGHT}')) AS destination",
        )
        .groupBy("origin", "destination")
        .agg(
            *named(
                steps="count(*)",
                revenue=f"sum(if(destination = '{BOUGHT}', revenue, 0))",
            )
        )
    )


def purchase_probability(
    counts: dict[tuple[str, str], int], removed: str | None = None
) -> float:
    """Return the exact probability of reaching Bought from Start without the `removed` channel."""
    states = sorted({origin for origin, _ in counts} - {removed})
    if START not in states:
        return 0.0
    # Each state's probability is the mean over its successors, weighted by transition count.
    coefficients = np.zeros((len(states), len(states)))
    conversions = np.zeros(len(states))
    for (origin, destination), count in counts.items():
        if origin == removed:
            continue
        row = states.index(origin)
        coefficients[row, row] += count
        if destination in states:
            coefficients[row, states.index(destination)] -= count
        elif destination == BOUGHT:
            conversions[row] = count
    return float(np.linalg.solve(coefficients, conversions)[states.index(START)])
