"""Token alignment against whole-text encodings compared byte by byte, on made-up texts."""

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayside.llm import alignment

DOCS = "doc_id long, text string, links string, n_a string"
TEXTS = [None, "", " ", "   ", "a", "trailing ", "  two  spaces  ", " é漢𓀀 a  b", "<|endoftext|> <s> </s> <unk> <0x0A>", "has ▁ itself",
         "a\n\n b\n\nc \n d\t\te \t", "a\x00b", " x 　y ", "🙂🙂 🙂é 漢漢漢", "1 22  333 '  's don't", "a" * 3000, "Å ﬁ é"]
TEXTS += [f"Unusual wordings number {i % 7} rearranged{i} 漢字{i}" for i in range(60)]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(alignment.tokenizer_file(alignment.BYTE_LEVEL_FILE))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=alignment.tokenizer_file(alignment.PIECE_FILE))


def whole_text(tokenizers, text):
    """Groups and links found by marking each byte with its tokens."""
    a, b = tokenizers
    if not text:
        return [], []
    alphabet = alignment.byte_level_alphabet()
    tokens = [[(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
              [(i, bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in tokens):
        return [], []
    owners = [[n for n, (_, t) in enumerate(side) for _ in t] for side in tokens]
    links = sorted(set(zip(*owners, strict=True)))
    groups, before = [[[], []]], None
    for place in zip(*owners, strict=True):
        if before and place[0] > before[0] and place[1] > before[1]:
            groups.append([[], []])
        for side in (0, 1):
            if not before or place[side] > before[side]:
                groups[-1][side].append(str(tokens[side][place[side]][0]))
        before = place
    return ["|".join(map(",".join, g)) for g in groups], [(tokens[0][i][0], tokens[1][j][0]) for i, j in links]


@pytest.mark.parametrize("common", [5, 200_000])
def test_alignment_and_scores_equal_whole_text_encodings(spark, tokenizers, common):
    rows = [(i if i % 11 else None, t, "x", "y") for i, t in enumerate(TEXTS)] + [(4, "a", "x", "y")]
    aligned = alignment.aligned_texts(spark.createDataFrame(rows, DOCS), alignment.tokenizer_file(alignment.BYTE_LEVEL_FILE),
                                      alignment.tokenizer_file(alignment.PIECE_FILE))
    got = alignment.link_scores(aligned, common)
    found = [whole_text(tokenizers, t) for _, t, *_ in rows]
    docs = Counter(link for _, links in found for link in set(links))
    best = Counter()
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    want = [(i, len(groups), len(links), sum(docs[k] == best[k[0]] for k in links), sum(docs[k] for k in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for (i, *_), (groups, links) in zip(rows, found, strict=True)]
    got = [tuple(r) for r in got.select("doc_id", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_documents(spark):
    aligned = alignment.aligned_texts(spark.createDataFrame([], DOCS), alignment.tokenizer_file(alignment.BYTE_LEVEL_FILE),
                                      alignment.tokenizer_file(alignment.PIECE_FILE))
    assert alignment.link_scores(aligned).count() == 0
