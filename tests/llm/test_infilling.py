"""Fill-in-the-middle texts against a plain version on made-up texts, odd ones included."""

import hashlib
import re

import numpy as np
import pytest

from quayside.llm import infilling

DOCS = "doc_id long, text string, form string, n string"
TEXTS = [None, "", " ", "a", "one two, three", "é漢🙂 words\n\n12 more" * 3, "holds <S> itself", "<", "x<S", "S>y", "ab" * 90_000,
         "漢" * 70_000, ("word " * 30_000) + "🙂" * 70_000] + [f"text number {i} < P> <{i}>" for i in range(60)]


@pytest.mark.parametrize("marks", [
    np.arange(200_000) % 9_000 == 0, np.random.default_rng(2).random(200_000) < 0.4, np.arange(200_000) % 60_000 > 9,
    np.append(np.zeros(140_000, bool), True), np.array([True])], ids=["arrays", "bitmaps", "runs", "gap", "single"])
def test_boundary_set_finds_every_member(marks):
    found = infilling.BoundarySet(marks)
    members = np.flatnonzero(marks)
    assert len(found) == len(members)
    for rank in {0, len(members) - 1, *np.random.default_rng(1).integers(0, len(members), 300).tolist()}:
        assert found.select(rank) == members[rank]


def test_container_kinds():
    kinds = [type(infilling.BoundarySet(m).containers[0]) for m in (
        np.arange(65_536) % 9_000 == 0, np.random.default_rng(2).random(65_536) < 0.4, np.arange(65_536) > 9)]
    assert kinds == [infilling.ArrayContainer, infilling.BitmapContainer, infilling.RunContainer]


def plain_version(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h4 % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_a_plain_version_and_restore_the_text(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)] + [(None, "no id here", "x", "y"), (4, TEXTS[4], "x", "y")]
    got = infilling.fill_in_middle(spark.createDataFrame(rows, DOCS))
    got = got.withColumn("restored", infilling.restored_text(got["output"], got["form"])).collect()
    want = {i: (t or "", plain_version(i, t)) for i, t, *_ in rows}
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.restored, (r.n, r.form, r.prefix_chars, r.middle_chars, r.output)) == want[r.doc_id]


def test_no_documents(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], DOCS)).count() == 0
