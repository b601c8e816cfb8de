"""How much a DataFrame's plan moves between tasks, and how many rows its joins make."""

from __future__ import annotations


def shuffled(df, metric: str = "shuffleRecordsWritten") -> int:
    """Run ``df`` and add up the rows (or another metric) of all its shuffles."""
    return _total(df, "ShuffleExchangeExec", metric)


def joined(df) -> int:
    """Run ``df`` and add up the rows that its joins make."""
    return _total(df, "JoinExec", "numOutputRows")


def _total(df, operator: str, metric: str) -> int:
    df.collect()
    plans, total = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif kind.endswith(operator):
            total += plan.metrics().apply(metric).value()
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
    return total
