"""Test daily run orchestration with mocked stages. Outputs are checked against SQL elsewhere."""

from datetime import timedelta
from unittest.mock import Mock

import pytest

from doorstep.plans import daily
from doorstep.plans.daily import DailyRun, DataQualityError
from doorstep.warehouse.star import Warehouse


@pytest.fixture
def stages(monkeypatch):
    stages = Mock()
    stages.test.return_value.failed = []
    monkeypatch.setattr(daily.lake_jobs, "run_ingest", stages.ingest)
    monkeypatch.setattr(daily.lake_jobs, "run_lake", stages.curate)
    monkeypatch.setattr(daily.lake_jobs, "read_for_loading", Mock())
    monkeypatch.setattr(Warehouse, "recreate", stages.recreate)
    monkeypatch.setattr(daily.warehouse_jobs, "load", stages.load)
    monkeypatch.setattr(daily.Marts, "build", stages.build)
    monkeypatch.setattr(daily.Marts, "test", stages.test)
    return stages


@pytest.fixture
def run(spark, tmp_path, lake):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    return DailyRun("today", Mock(), lake, warehouse, retry_delay=timedelta(0))


def get_called_stages(stages: Mock) -> list[str]:
    return [name for name, _args, _kwargs in stages.mock_calls]


def test_stages_run_once_in_order_and_mark_run_finished(run, stages):
    run.run()
    run.run()
    assert get_called_stages(stages) == [
        "ingest",
        "curate",
        "recreate",
        "load",
        "build",
        "test",
    ]
    assert run.has_finished()


def test_failed_stage_is_retried_twice_and_rerun_resumes_from_it(run, stages):
    stages.load.side_effect = OSError
    with pytest.raises(OSError):
        run.run()
    assert get_called_stages(stages) == [
        "ingest",
        "curate",
        "recreate",
        "load",
        "load",
        "load",
    ]
    assert not run.has_finished()

    stages.reset_mock(side_effect=True)
    run.run()
    assert get_called_stages(stages) == ["load", "build", "test"]


def test_data_quality_failure_is_not_retried_and_leaves_run_unfinished(run, stages):
    stages.test.return_value.failed = ["unique(order_id)"]
    with pytest.raises(DataQualityError, match="unique"):
        run.run()
    assert stages.test.call_count == 1
    assert not run.has_finished()
