"""Tests for the scheduled refresh and the dashboard."""

from dataclasses import replace

import pytest
from crewlens.plans.attrition import ModelSettings
from crewlens.plans.dashboard import Dashboard
from crewlens.sources.exports import Exports
from tests.helpers import (
    collect_sorted,
)


def statuses_by_task(task_results):
    return {result.task: result.status for result in task_results}


def test_dashboard_loads_manually_created_exports(spark, tmp_path):
    (tmp_path / "hr_live_export.csv").write_text(
        " EMPLOYEE ID ,Department\n1,Ops\n1,Ops\n2,Lab\n"
    )
    (tmp_path / "attrition_risk.csv").write_text(
        "Risk Label,Risk Score,Employee Id\nHigh,0.9,1\nLow,0.1,2\n"
    )
    dashboard = Dashboard.load(Exports(spark, str(tmp_path)))
    nonzero_kpis = {
        name: value
        for name, value in dashboard.kpis().first().asDict().items()
        if value
    }
    assert nonzero_kpis == dict(
        total_employees=2,
        active=2,
        pct_active=100,
        high_risk=1,
        low_risk=1,
        total_scored=2,
    )
    assert collect_sorted(
        dashboard.scores_with_department().select("department", "risk_score")
    ) == [("Lab", 0.1), ("Ops", 0.9)]
    assert list(dashboard.row_counts.values()) == [3, 2, 0, 0, 0]
