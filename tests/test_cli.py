"""Tests for the command-line interface. All records are synthetic."""

from datetime import date
from uuid import uuid4

import pytest

from tests.comparing import collect_sorted_rows
from tests.extracts import utc
from wardline.cli import parse_job_options, main
from wardline.feeds import DIAGNOSIS, VISIT
from wardline.jobs import JOBS


def test_every_job_is_listed_with_a_description(capsys):
    main(["jobs"])
    job_lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in job_lines] == list(JOBS)
    assert all(len(words) > 4 for words in job_lines)


@pytest.mark.parametrize(
    "job, assignment, value",
    [
        ("worst_hospitals_for_category", "category=7", "7"),
        ("readmission_threshold_sweep", "thresholds=3,10", (3, 10)),
        ("visit_quarantine", "strict=True", True),
        ("visit_cost_model", "train_before=2024-01-31", date(2024, 1, 31)),
        ("kpi_restatement", "cutoff=2024-01-31", utc(2024, 1, 31)),
    ],
)
def test_options_are_cast_to_parameter_type(job, assignment, value):
    assert list(parse_job_options(JOBS[job], [assignment]).values()) == [value]


def test_unknown_option_exits_and_lists_valid_options(capsys):
    with pytest.raises(SystemExit):
        main(["run", "chart_review_sample", "anywhere", "size=3"])
    assert "Its options: charts, label" in capsys.readouterr().err


def test_end_to_end_from_landing_files_to_report(spark, tmp_path, capsys):
    files = {
        "in/diagnosis/1.csv": [DIAGNOSIS.header, "D1,Cough"],
        "in/visit/1.csv": [
            VISIT.header,
            "V1,P1,H1,2024-01,2024-02,D1,1",
            "V2,P1,H1,2024-03,,D1,2",
        ],
        "categories.csv": ["diagnosis_desc,diagnosis_category", "Cough,Lungs"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
    warehouse_path = str(tmp_path / "warehouse")
    report_path = str(tmp_path / "report")
    prefix = f"cli_{uuid4().hex}_"

    main(["refresh", str(tmp_path / "in"), warehouse_path, "--prefix", prefix])
    main(["compact", warehouse_path])
    main(["load-categories", str(tmp_path / "categories.csv"), warehouse_path])
    main(["run", "readmissions_by_category", warehouse_path, "--output", report_path])
    assert collect_sorted_rows(spark.read.parquet(report_path)) == [("Lungs", 1)]

    capsys.readouterr()
    main(
        ["sql", warehouse_path, f"SELECT max(visit_id) FROM {prefix}silver.fact_visit"]
    )
    assert "V2" in capsys.readouterr().out

    main(["erase", warehouse_path, "2000-01-01", "--output", f"{report_path}-erased"])
    assert (
        spark.read.parquet(f"{report_path}-erased")
        .filter("rows_before <> rows_after")
        .isEmpty()
    )
    main(["withdraw", warehouse_path, "1.csv"])
    assert capsys.readouterr().out.count("removed") == 2
