"""The command-line runner lists the jobs and runs one."""

from troika.__main__ import available_jobs, main


def test_lists_every_job_with_a_description(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(available_jobs())
    assert all(len(line.split(None, 1)) == 2 for line in out)


def test_runs_a_job(data_root, spark, capsys):
    assert main(["top_words", f"{data_root}/sf0.001", "--limit", "3"]) == 0
    assert "rank" in capsys.readouterr().out


def test_report_build_resumes_in_the_same_folder(data_root, spark, work_dir, capsys):
    out = f"{work_dir}/reports"
    args = ["build_reports", f"{data_root}/sf0.001", "--out", out, "--as-of", "2023-03-01", "--limit", "50"]
    assert main(args) == 0
    first = capsys.readouterr().out
    assert main(args) == 0
    assert capsys.readouterr().out == first
