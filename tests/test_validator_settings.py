"""The validator with lookup files by path, another candidate element and registries that are down."""

from datetime import datetime

from litmine.plans.validator_settings import ValidatorSettings, validate_with_settings
from litmine.sources.lookups import read_numbered_lines


def candidate(domain, method, text):
    return f'<x:id db="{domain}" valmethod="{method}" domain="{domain}" context="" wsize="5" sec="">{text}</x:id>'


def sentence(*parts):
    return f"<SENT sid=\"1\"><plain>{' '.join(parts)}</plain></SENT>"


def test_settings(spark, tmp_path):
    # Documents and lookup files made up for the test.
    (tmp_path / "cached").write_text("A1 own invalid own\nA1 own valid own\nA2 own valid own\nA2 own invalid own\n")
    (tmp_path / "blacklist").write_text("# prefix\n10.5555 9 0\n")
    docs = {"down": sentence(candidate("down", "online", "D1")), "unknown": sentence(candidate("other", "online", "O1")),
            "known": sentence(candidate("up", "online", "U1"), candidate("up", "online", "U2")),
            "cached": sentence(candidate("own", "cached", "A1"), candidate("own", "cached", "A2")),
            "doi": sentence(candidate("doi", "online", "10.5555/abc"), candidate("doi", "online", "10.7777/abc")),
            "plain": sentence("no candidate", '<z:acc valmethod="noval">A1</z:acc>')}
    frame = spark.createDataFrame([(k, datetime(2026, 1, 1), v) for k, v in docs.items()], "doc_key string, received_at timestamp, markup string")
    registry = spark.createDataFrame([("up", "U1"), ("down", "D9"), ("doi", "10.5555/ABC"), ("doi", "10.7777/ABC")], "domain string, id string")

    def run(name, **changes):
        settings = ValidatorSettings(str(tmp_path / "cached"), str(tmp_path / "blacklist"), "x:id", ("down",), **changes)
        return {r.doc_key: r for r in validate_with_settings(frame, registry, settings, str(tmp_path / name)).collect()}

    found = run("accepting")
    assert {k: tuple(r[1:4]) for k, r in found.items()} == {
        "down": (1, 0, 0), "unknown": (1, 0, 0), "known": (1, 1, 0),
        "cached": (1, 1, 0), "doi": (1, 1, 0), "plain": (0, 0, 0)}
    assert found["plain"].markup_out == docs["plain"]
    assert found["down"].markup_out == sentence('<x:id db="down" ids="D1">D1</x:id>')
    strict = run("strict", accept_unavailable=False)
    assert strict["down"].unresolved == strict["unknown"].unresolved == 1
    assert strict["down"].markup_out == docs["down"]


def test_line_numbers_follow_the_file(spark, tmp_path):
    lines = [str(i) if i % 3 else "" for i in range(500)]
    (tmp_path / "lines").write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        read = read_numbered_lines(spark, str(tmp_path / "lines")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len({r.line_no for r in read}) == 500
    assert [r.line for r in sorted(read, key=lambda r: r.line_no)] == lines
