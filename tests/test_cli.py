"""The command line lists the jobs and runs one with keyword arguments."""

from __future__ import annotations

import inspect

import pytest

from flowmatrix.__main__ import _arguments, jobs, main


def test_job_table_holds_the_jobs():
    table = jobs()
    assert {"traffic_matrix", "run_month", "top_daily_pairs", "build_asn_dimension"} <= set(table)
    assert "new_store" not in table and "loaded_store" not in table


def test_list_and_run(spark, sf01, capsys, tmp_path):
    assert main(["list"]) == 0
    assert "traffic_matrix" in capsys.readouterr().out
    out = tmp_path / "lookup"
    assert main(["pair_bytes_lookup", sf01, "--src-as", "4200000015", "--dst-as", "4200000001",
                 "--out", str(out), "--format", "json"]) == 0
    row = spark.read.json(str(out)).first()
    assert (row.src_as, row.dst_as) == (4200000015, 4200000001) and row.bytes >= 0


def test_arguments_follow_the_declared_types():
    day = inspect.signature(jobs()["run_router_day"]).parameters
    assert _arguments(["--force"], day) == {"force": True}
    for wrong in (["--nothing", "1"], ["stray"], ["--force", "maybe"]):
        with pytest.raises(ValueError):
            _arguments(wrong, day)

    def job(spark, tables_dir, routers: list[str] | None = None, numbers: tuple[int, ...] = (1,)):
        pass

    job = inspect.signature(job).parameters
    assert _arguments(["--routers", "pe0000-akl"], job) == {"routers": ["pe0000-akl"]}
    assert _arguments(["--routers", "0001,0002", "--numbers", "3"], job) == {"routers": ["0001", "0002"], "numbers": [3]}
