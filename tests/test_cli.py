"""Subcommands on small files."""

from strata import cli
from strata.plans import comments, logs
from strata.sinks.files import write_json
from strata.sources.schemas import COMMENT_COLUMNS
from strata.sources.versioned import read_version
from strata.tables import load_table


def test_correlation_of_a_stored_table_equals_that_of_its_lines(spark, sf0001, tmp_out, capsys):
    lines = load_table(spark, sf0001, "log_lines")
    lines.select("line").write.text(f"{tmp_out}/lines")
    assert cli.main(["load-access-logs", f"{tmp_out}/lines", tmp_out, "logs"]) == 0
    cli.main(["traffic-correlation", f"{tmp_out}/lines"])
    from_lines = capsys.readouterr().out
    cli.main(["traffic-correlation", "--keyspace", tmp_out, "--table", "logs"])
    r = logs.traffic_correlation(logs.parse_access_logs(lines)).first()["r"]
    for out in (from_lines, capsys.readouterr().out):
        assert abs(float(out.split()[2]) - r) < 1e-9


def test_upserts_build_a_table(spark, sf0001, tmp_out):
    raw = load_table(spark, sf0001, "comments").select(*COMMENT_COLUMNS)
    write_json(raw, f"{tmp_out}/batch")
    for _ in range(2):
        cli.main(["upsert-comments", f"{tmp_out}/batch", f"{tmp_out}/table"])
    assert read_version(spark, f"{tmp_out}/table").count() == comments.latest_comments(raw).count()
