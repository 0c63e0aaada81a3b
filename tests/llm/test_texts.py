"""Operators on texts against plain Python versions. All texts here are made up."""

import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagewright.llm import bpe, language, lines, packing, personal_data, quality, secrets, token_store
from pagewright.llm.tokens import byte_encoder, vocabulary_path

ODD = [
    (1, "Shared line\nOnly here: Ünï 你好"), (2, " shared LINE \nother"), (3, None), (4, ""), (5, "\n\n"),
    (5, "repeated id"), (6, "repeated row"), (6, "repeated row"), (None, "no id\nshared line"),
    (7, "a  b\t<|endoftext|>  c'll ΣΑΣ ½ 12 \x1c x"), (8, "long " * 3000), (9, "\x00\x07é"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns whose names clash with what the operators add."""
    rows = [(i, t, "host", -1, "mine") for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines long, extra string")


def by_row(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_common_lines_leave_every_document(docs):
    found = by_row(lines.drop_common_lines(docs, min_docs=3), "doc_id", "text", "n_lines", "n_dropped", "extra")
    expected = []
    for i, text in ODD:
        own = (text or "").split("\n")
        # "shared line" stands in three documents; the empty line in three as well, but has no characters.
        kept = [line for line in own if line.strip().lower() != "shared line"]
        expected.append((i, "\n".join(kept), len(own), len(own) - len(kept), "mine"))
    assert found == sorted(expected, key=repr)


def test_operators_accept_an_empty_table(docs):
    none = docs.where("false")
    assert lines.drop_common_lines(none).count() == 0
    assert secrets.scan_secrets(none).count() == 0
    assert quality.judge_quality(none).count() == 0
    assert language.fit(docs.withColumn("lang", F.lit(None).cast("string"))) == ([], {})
    assert packing.pack_pieces(packing.cut_pieces(none, vocabulary_path("byte_bpe_50k.json"))).count() == 0
    assert token_store.read_tokens(token_store.write_tokens(none, vocabulary_path("byte_bpe_50k.json"))).count() == 0


def test_word_vocabulary_ids_equal_the_library(docs):
    path = vocabulary_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for text, ids, decoded in map(tuple, bpe.encode_and_decode(docs, path).select("text", "ids", "decoded").collect()):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_byte_vocabulary_ids_equal_the_library():
    path = vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for text in [t or "" for _, t in ODD] + [" " * 50 + "x", "\n" * 150_000 + "x"]:
        assert np.frombuffer(byte_encoder(path).encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_give_back_every_document_in_order(docs):
    path = vocabulary_path("byte_bpe_50k.json")
    stored = [tuple(r) for r in token_store.read_tokens(token_store.write_tokens(docs, path)).collect()]
    expected, start = [], 0
    for i, text in sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = byte_encoder(path).encode(text) + bytes(4)
        expected.append((i, start, ids))
        start += len(ids) // 4
    assert sorted(stored, key=lambda r: r[1]) == expected


def test_any_token_is_read_without_its_neighbours():
    ids = np.random.default_rng(1).choice([3, 255, 256, 65535, 65536, 1 << 24], 5000).astype(np.uint32)
    levels = token_store.pack(ids)
    for start, end in [(0, 5000), (0, 0), (511, 513), (4999, 5000), (1024, 1025), (700, 3000)]:
        assert (token_store.unpack(*levels, start, end) == ids[start:end]).all()


def test_packing_is_gapless_and_near_the_bound(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), (F.pmod(F.xxhash64("id"), F.lit(1024)) + 1).alias("length"))
    packed = packing.pack_pieces(rows).toPandas().sort_values(["sequence_id", "offset"])
    lengths = packed.groupby("sequence_id").length
    assert len(packed) == 6000 and lengths.sum().max() <= 1024
    assert (packed.offset == lengths.cumsum() - packed.length).all()
    assert packed.sequence_id.nunique() <= 1.02 * packed.length.sum() / 1024


def test_lots_do_not_add_partly_filled_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "LOT", 300)
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), (F.pmod(F.xxhash64("id"), F.lit(300)) + 1).alias("length"))
    packed = packing.pack_pieces(rows).toPandas().sort_values(["sequence_id", "offset"])
    lengths = packed.groupby("sequence_id").length
    assert sorted(packed.doc_id) == list(range(6000)) and lengths.sum().max() <= 1024
    assert (packed.offset == lengths.cumsum() - packed.length).all()
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 1024) + 1


def test_only_long_documents_are_cut(docs):
    path = vocabulary_path("byte_bpe_50k.json")
    pieces = packing.cut_pieces(docs.where("doc_id = 8"), path).orderBy("piece").collect()
    ids = byte_encoder(path).encode("long " * 3000) + (2).to_bytes(4, "little")
    assert [p.length for p in pieces] == [len(ids) // 4 % 1024, 1024, 1024]
    assert all(p.ids_crc32 == zlib.crc32(ids[4 * p.start:4 * (p.start + p.length)]) for p in pieces)


def test_quality_measures_and_host_lines(spark):
    clean = " ".join(f"w{i}" for i in range(40))
    rows = [(i, f"menu one two three four five six\nunique{i}", "a") for i in range(12)]
    rows += [(20, clean, "a"), (21, clean + "\n" + clean, "a"), (22, None, None)] + [(30 + i, clean + "!", "a") for i in range(12)]
    found = {r.doc_id: r for r in quality.judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_words=5).collect()}
    assert found[20].kept and not found[20].base_failed and found[20].word_chars == len(clean.replace(" ", ""))
    assert found[21].n_dup_lines == 1 and found[21].n_repeat_words == 80 and not found[21].kept
    assert not found[3].base_failed and not found[3].kept, "only its host's menu and one word"
    assert all(found[30 + i].kept for i in range(12)), "exact copies are no boilerplate"
    assert found[22].n_words == 0 and not found[22].kept


def test_secrets_by_pattern_and_checksum():
    # Made-up credentials.
    body = b"A1b2" * 7 + b"xy"
    token = b"ghp_" + body + secrets.base62_crc32(body)
    text = "é password: hunter22 Token='abc' AKIA".encode() + b"Z" * 16 + b" " + b"0f" * 12 + b" " + token + b" ghp_" + b"q" * 36
    found = [(k, text[s:e]) for k, s, e in secrets.find_secrets(text)]
    assert found == [("assign", b"password: hunter22"), ("access", b"AKIA" + b"Z" * 16), ("hex", b"0f" * 12), ("code_host", token)]
    assert secrets.in_code_points(text, [("x", 3, 5)]) == [("x", 2, 4)]


def test_personal_data_in_other_forms_is_added(spark):
    # Made-up numbers.
    text = "call (279) 555-0216 or +1 (279) 555-0216, mail a.b@c.example, host 10.0.0.300 10.0.0.1"
    row = personal_data.scan_personal_data(spark.createDataFrame([(text,), (None,)], "text string"), personal_data.train()).first()
    base = {text[s.start:s.end] for s in row.base_spans}
    assert base == {"+1 (279) 555-0216", "a.b@c.example", "10.0.0.1"}
    assert "(279) 555-0216" in {text[s.start:s.end] for s in row.spans}
    assert not re.search(r"555|@", row.redacted)


def test_copies_of_a_text_take_one_place_in_the_language_sample(spark, monkeypatch):
    texts = spark.createDataFrame([(f"text number {i}",) for i in range(20)], "text string")
    first = texts.orderBy(F.xxhash64("text")).first().text
    copies = spark.range(30).select(F.lit(first).alias("text"))
    monkeypatch.setattr(language, "train", lambda windows, labels, n: windows)
    windows = language.fit(texts.union(copies).withColumn("lang", F.lit("en")), per_language=10)[1]
    assert len(windows) == len(np.unique(windows, axis=0)) == 10


def test_personal_data_in_long_runs_without_blanks():
    # Made-up numbers.
    field = personal_data.train()

    def added(text):
        return [text.encode()[s:e].decode() for _, s, e in personal_data.find_personal_data(text.encode(), field)[1]]

    filler = '"name":"someone","colour":"blue",' * 4
    assert added(f'{{{filler}"mail":"a.b@c.example","tel":"279-555-0216",{filler}"n":12}}') == ["279-555-0216"]
    assert added("文" * 40 + "279-555-0216" + "文" * 40) == ["279-555-0216"]
    assert added("x" * 120 + "279-555-0216" + "x" * 120) == ["279-555-0216"]
    assert added(f'{{{filler}"tel":"(279) 555-0216",{filler}"n":12}}') == ["(279) 555-0216"]
    assert not any("y" in found for found in added(f"(279) {'y' * 120}1 555-0216")), "no entity reaches over other text"


def test_language_of_held_out_texts(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    learned, other = docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 = 1")
    named = language.identify(other, language.fit(learned))
    assert named.where("lang_pred = lang").count() >= 0.97 * named.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r.lang_pred for r in language.identify(odd, language.fit(learned)).collect()} == {"und"}


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["½ 12", "²①Ⅷ", "é", "12"])], "doc_id long, text string")
    model = language.fit(spark.createDataFrame([("some words here", "en"), ("des mots ici", "fr")], "text string, lang string"))
    assert [r.lang_pred == "und" for r in language.identify(docs, model).orderBy("doc_id").collect()] == [True, True, False, True]


def test_long_texts_are_coded_in_parts(monkeypatch):
    from pagewright.llm import near_dup
    text = b" ".join(b"word%d" % i for i in range(500)) + b"  Last\t"
    whole = near_dup.word_codes(text)
    monkeypatch.setattr(near_dup, "PART", 64)
    assert np.array_equal(near_dup.word_codes(text), whole) and len(whole) == 501


def test_long_texts_are_encoded_in_pieces(docs, monkeypatch):
    path = vocabulary_path("word_bpe_49k.json")
    text = "".join(f"word{i} it's <|endoftext|> {i}% " for i in range(300))
    monkeypatch.setattr(bpe, "AT_ONCE", 100)
    encoder = bpe.word_encoder(path)
    assert len(list(bpe.pieces(text))) > 50 and "".join(bpe.pieces(text)) == text
    ids = b"".join(ids for ids, _ in encoder.encode(list(bpe.pieces(text))))
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
