"""The command line runs the path-taking jobs."""

import glob

import pytest

from tessera.__main__ import _parser, main


def test_parser_knows_every_command():
    p = _parser()
    for cmd in ["word-count", "word-count-by-initial", "two-leg-totals", "two-leg-mean",
                "monthly-report", "delay-table-load", "delay-table-report", "kmeans-members",
                "kmeans-report", "ingest-flights", "ingest-songs", "stream-word-count",
                "stream-monthly-delay", "stream-two-leg"]:
        assert p.parse_args([cmd, "in", "out"]).command == cmd
    with pytest.raises(SystemExit):
        p.parse_args(["no-such-command", "in", "out"])


def test_word_count_command(spark, scratch, monkeypatch):
    import os
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w") as fh:
        fh.write("to be or not to be\n")     # made-up text
    monkeypatch.setattr(spark, "stop", lambda: None)
    main(["word-count", f"{scratch}/in", f"{scratch}/out"])
    lines = []
    for f in glob.glob(f"{scratch}/out/part-*"):
        lines += open(f).read().split()
    pairs = dict(zip(lines[0::2], lines[1::2]))
    assert pairs == {"to": "2", "be": "2", "or": "1", "not": "1"}
