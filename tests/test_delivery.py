import json

import pytest
from churnwise.streaming import delivery

# Made-up log lines: three good ones, the others broken in one way each.
LINES = [
    '\ufeff{"ts": 1, "userId": "a"}', '{"ts": 2, "userId": "b", "ts": 3}\r', "  \t", "{'ts': 4}", '{"ts": 5}]', '{"ts": 6', "[]", "null", "42",
    '{"ts": "7"}', '{"length": 3, "more": {}}', '{"sessionId": 1.5}', "",
]
COUNTS = (13, 3, 2, 3, 3, 2)


def counts(store):
    return {r.file_name.rsplit("/", 1)[-1]: tuple(r)[1:] for r in delivery.delivery_report(store).collect()}


def loaded(store):
    return sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.ts) for r in store.read("raw_log").collect())


def write(folder, name, lines):
    (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")


def test_a_stopped_load_goes_on_without_losing_or_repeating(spark, tmp_path, monkeypatch):
    folder, state = tmp_path / "in", str(tmp_path / "state")
    folder.mkdir()
    for name in "abc":
        write(folder, f"{name}.jsonl", LINES)
    add, done = delivery.add_lines, []

    def stops(store, lines, batch_id):
        add(store, lines, batch_id)
        done.append(batch_id)
        if len(done) == 2:
            raise RuntimeError("stopped after the commit, before the checkpoint")

    monkeypatch.setattr(delivery, "add_lines", stops)
    with pytest.raises(Exception, match="stopped"):
        delivery.load_log_files(spark, str(folder), state, batch_bytes=1)
    write(folder, "d.jsonl", LINES[:1])
    store = delivery.load_log_files(spark, str(folder), state, batch_bytes=1)
    assert done.count(done[1]) == 2 and len(done) == 5
    assert counts(store) == {"a.jsonl": COUNTS, "b.jsonl": COUNTS, "c.jsonl": COUNTS, "d.jsonl": (1, 1, 0, 0, 0, 0)}
    assert len(loaded(store)) == len(set(loaded(store))) == 10
