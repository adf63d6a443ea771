"""Token alignment against a plain comparison of every pair of byte ranges."""

from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripstack.llm import alignment
from tripstack.llm.bpe import byte_letters, default_tokenizer

A_FILE, B_FILE = default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "the cat", "The cat sat on the mat, thecat!", "naïve café 語 🙂", "▁ marked", "a\u0000b",
    "x<|endoftext|>y </s> <0x41>", "  two  spaces\t\n", "unbelievable internationalisation " * 60, "the cat", "the cat sat",
]


def spans(ids, size_of):
    at, found = 0, []
    for i in ids:
        found.append((i, at, at := at + len(size_of(i))))
    return found


def align_plainly(texts):
    a_side, b_side = Tokenizer.from_file(A_FILE), SentencePieceProcessor(model_file=B_FILE)
    a_side.encode_special_tokens = True
    byte_of = {letter: bytes([byte]) for byte, letter in enumerate(byte_letters())}

    def a_bytes(i):
        return b"".join(byte_of[c] for c in a_side.id_to_token(i))

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    docs = []
    for text in texts:
        a = spans(a_side.encode(f" {text}", add_special_tokens=False).ids if text else [], a_bytes)
        b = spans(b_side.encode(text) if text else [], b_bytes)
        if not text or not b"".join(a_bytes(i) for i, *_ in a) == f" {text}".encode() == b"".join(b_bytes(i) for i, *_ in b):
            a = b = []
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b))
            for low, high in zip([0, *cuts], cuts)
        ]
        docs.append((len(a), len(b), len(cuts), links, ";".join(groups)))
    held = Counter(pair for *_, links, _ in docs for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    return [
        (n_a, n_b, n_groups, len(links), groups, sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links))
        for n_a, n_b, n_groups, links, groups in docs
    ]


def test_alignment_equals_plain_comparison(spark, scratch, monkeypatch):
    monkeypatch.setattr(alignment, "RUN_BYTES", 40)
    texts = TEXTS + ["the cat sat"] * 30
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    found = alignment.align_tokenizers(df.repartition(5), scratch, A_FILE, B_FILE).orderBy("doc_id").collect()
    assert [tuple(row) for row in found] == [(i, *row) for i, row in enumerate(align_plainly(texts))]
    assert alignment.align_tokenizers(df.limit(0), f"{scratch}/none", A_FILE, B_FILE).count() == 0
