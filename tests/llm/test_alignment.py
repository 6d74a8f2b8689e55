"""Token alignment against a comparison of every pair of tokens."""

import hashlib
import os
from collections import Counter

import sentencepiece
import tokenizers

from pharmasig.llm.alignment import align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def spans(ids, entries):
    out, at = [], 0
    for n, entry in zip(ids, entries, strict=True):
        out.append((n, at, at + len(entry)))
        at += len(entry)
    return out


def whole_text_tokens(texts):
    """Ids and byte spans of both sides, from encoding each text as a whole; None where a side changes the text."""
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    # A byte-level vocabulary writes bytes that aren't printable as letters from U+0100 on.
    printable = [b for b in range(256) if chr(b).isprintable() and b not in (32, 173)]
    letters = {chr(b): b for b in printable}
    letters.update({chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)})
    for text in texts:
        if not text:
            yield None
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        bytes_a = [bytes(letters[c] for c in first.id_to_token(n)) for n in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(n) else p.replace("▁", " ").encode() for n, p in zip(b, second.id_to_piece(b))]
        same = b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode()
        yield (spans(a, bytes_a), spans(b, bytes_b)) if same else None


def expected(texts):
    found = list(whole_text_tokens(texts))
    links = [[(x[0], y[0]) for x in t[0] for y in t[1] if x[1] < y[2] and y[1] < x[2]] if t else [] for t in found]
    counts = Counter(pair for row in links for pair in row)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for t, row in zip(found, links, strict=True):
        if not t:
            yield (0, 0, 0, 0, 0, 0, "")
            continue
        ends = sorted({x[2] for x in t[0]} & {x[2] for x in t[1]})
        groups = ["|".join(",".join(str(n) for n, s, e in side if start <= s and e <= end) for side in t) for start, end in zip([0, *ends], ends)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        yield (len(t[0]), len(t[1]), len(ends), len(row), sum(counts[p] == best[p[1]] for p in row), sum(counts[p] for p in row), digest)


# Made up: white space of all kinds, scripts without spaces, control strings, and the mark that pieces write a space with.
TEXTS = [
    "The cat's toys weren't 12345 cheap.", " two  leading  and trailing  ", "a ", " ", "  \n\n  b\n c\t d \r\n", "Größe über Äpfel ça été",
    "日本語のテキスト and 한국어", "<|endoftext|> </s><s> [INST] <0x0A>", "odd▁mark", "x" * 300, "🙂🙃 é     q ᠎ r", "tab\x1c \x85 z", None, "", "the the the the",
    "word " * 500, "'s 't 'LL", "The cat's toys weren't 12345 cheap.",
]


def test_alignment_equals_all_pairs_of_tokens(spark):
    docs = spark.createDataFrame([(n, t, "a", "b", 1) for n, t in enumerate(TEXTS)], "doc_id long, text string, a string, row string, times int")
    want = dict(enumerate(expected(TEXTS)))
    # With few frequent pairs most counts come from the join, with many from the table sent to the tasks.
    for frequent in (1, 40, 10_000):
        got = {r[0]: tuple(r[1:]) for r in align_tokenizers(docs, *FILES, frequent_pairs=frequent).collect()}
        assert got == want


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    got = align_tokenizers(docs, *FILES).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in got) == [(0, 1), (1, 4), (1, 4)]
    assert align_tokenizers(docs.limit(0), *FILES).count() == 0
