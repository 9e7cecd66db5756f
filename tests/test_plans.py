"""Plan shapes: the rule path stays in the JVM and order-dependent jobs avoid global windows."""

import re

import pytest

from tests.helpers import sf_dir
from tidewatch.plans import detection, flows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [detection.builtin_rule_hits, detection.match_rules,
                                 detection.rule_verdict_counts, detection.decide_logged_flows])
def test_rule_path_has_no_python(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [
                                 flows.stratified_validation_split])
def test_row_level_windows_are_partitioned(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.01")))
    windows = re.findall(r"Window \[[^\n]*\], \[([^\]]*)\], \[", plan)
    assert windows, "expected windows in the plan"
    # Only the small table of per-range totals may be ordered within its group alone; every
    # window carries partition keys.
    assert all(w.strip() for w in windows)
