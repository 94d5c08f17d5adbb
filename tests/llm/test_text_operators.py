"""Operators that judge or encode one text at a time, against plain Python versions."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpora import corpus, odd_texts, prose
from terrasift.llm import byte_bpe, cleaning, licenses, secrets, token_files, toxicity, winnowing
from terrasift.llm.automata import Automaton


def by_id(df, *columns):
    return {row.doc_id: tuple(row[c] for c in columns) if len(columns) > 1 else row[columns[0]] for row in df.collect()}


def test_byte_bpe_equals_the_reference_library_and_decodes_back(spark):
    texts = odd_texts()
    vocabulary = byte_bpe.default_vocabulary()
    encoded = byte_bpe.encode(corpus(spark, texts), vocabulary)
    with open(vocabulary) as lines:
        ranks = byte_bpe.Vocabulary(lines.read()).ranks
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    assert by_id(encoded, "ids") == {i: library.encode_ordinary(text or "") for i, text in enumerate(texts)}
    decoded = byte_bpe.decode(encoded.select("doc_id", "ids"), vocabulary)
    assert by_id(decoded, "decoded") == {i: text or "" for i, text in enumerate(texts)}
    assert byte_bpe.encode(corpus(spark, []), vocabulary).count() == 0


def test_byte_bpe_encodes_frequent_pieces_once_however_many_rare_ones_come_between(monkeypatch):
    monkeypatch.setattr(byte_bpe, "PIECES", 20)
    monkeypatch.setattr(byte_bpe, "STATES", 50)
    with open(byte_bpe.default_vocabulary()) as lines:
        vocabulary = byte_bpe.Vocabulary(lines.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    asked, encode = Counter(), byte_bpe.Encoder._piece
    monkeypatch.setattr(byte_bpe.Encoder, "_piece", lambda self, piece: asked.update([piece]) or encode(self, piece))
    encoder, draw = byte_bpe.Encoder(vocabulary), random.Random(2)
    for _ in range(300):  # made-up words around a frequent one
        text = " frequentest ".join("".join(draw.choices(" thingeré", k=12)) for _ in range(3))
        assert encoder.encode(text).tolist() == library.encode_ordinary(text)
    assert asked[b" frequentest"] == 1 and sum(asked.values()) > 400


def test_token_pairs_are_judged_as_by_merging_them():
    with open(byte_bpe.default_vocabulary()) as lines:
        learned = byte_bpe.Vocabulary(lines.read())
    # Made up: "abc" is merged from "bc", whose rank is higher, and no merge leads to "xyz".
    tokens = [*(bytes([b]) for b in range(256)), b"abc", b"bc", b"ab", b"xyz", b"aa", b"aaa", b"aaaa"]
    odd = byte_bpe.Vocabulary("\n".join(f"{base64.b64encode(token).decode()} {rank}" for rank, token in enumerate(tokens)))
    draw = random.Random(1)
    pairs = [(learned, *draw.choices(list(learned.ranks), k=2)) for _ in range(5000)]
    for token in draw.sample([token for token in learned.ranks if len(token) > 1], 5000):
        pairs += [(learned, token[:i], token[i:]) for i in range(1, len(token)) if {token[:i], token[i:]} <= learned.ranks.keys()]
    pairs += [(odd, left, right) for left in [b"", *tokens[97:]] for right in tokens[97:]]
    for vocabulary, left, right in pairs:
        assert vocabulary.compatible(left, right) == (vocabulary.merged(left + right) == [token for token in (left, right) if token])


def test_decoder_holds_characters_split_between_tokens():
    with open(byte_bpe.default_vocabulary()) as lines:
        vocabulary = byte_bpe.Vocabulary(lines.read())
    ids = [vocabulary.ranks[bytes([b])] for b in "😀é".encode()]
    assert byte_bpe.Decoder(vocabulary).decode(ids, at_once=1) == "😀é"
    assert byte_bpe.Decoder(vocabulary).decode(ids[:2], at_once=1) == "�"


def test_token_files_keep_order_and_ids(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1000)
    texts = odd_texts()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    manifest = token_files.write_token_files(corpus(spark, texts), path, scratch)
    rows = token_files.read_token_files(manifest).orderBy("start").collect()
    start = 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)
    empty = token_files.write_token_files(corpus(spark, []), path, scratch)
    assert token_files.read_token_files(empty).count() == 0


def test_words_are_encoded_alike_in_slices_of_a_batch():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        encoder = token_files.WordEncoder(file.read())
    texts = pa.array([text for text in odd_texts() + [prose(i, 50) for i in range(200)]])
    for start in range(0, len(texts), 30):
        part = texts.slice(start, 30)
        expected = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in part.to_pylist()]
        assert [ids.tolist() for ids in encoder.encode(part)] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_any_tokenizer_file_gives_the_library_s_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path) as file:
        encoder = token_files.WordEncoder(file.read())
    library = Tokenizer.from_file(path)
    texts = ["a \\\u058b b", "x\u209e9", "don't stop, it's 12:30", *odd_texts()]  # two code points without a character
    expected = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_millions_of_distinct_words_repeat_nothing(spark):
    text = F.expr("array_join(transform(sequence(1, 3000000), i -> concat('w', i)), ' ')")
    row = cleaning.text_figures(spark.range(1).select(text.alias("text"), F.lit("kept").alias("_words"))).drop("text").first()
    assert (row.n_words, row.n_repeat_words, row._words) == (3_000_000, 0, "kept")


def test_text_figures_equal_a_plain_count(spark):
    texts = odd_texts() + ["same line\nsame line\n\n\nother | $5"]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = by_id(cleaning.text_figures(corpus(spark, texts)), *columns)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                          len(lines) - len(set(lines)), len(covered))


def test_failing_lines_are_removed_and_count_as_lost(spark):
    good = prose(5, 80).replace("\n", " ")
    texts = [good + "\nHome | News | Shop | Contact", "\n".join(["Home | News | Shop | Help"] * 30) + "\n" + good[:100], None]
    got = by_id(cleaning.judge(corpus(spark, texts)), "cleaned", "kept")
    assert got[0] == (good, True)
    assert not got[1][1] and got[1][0] == good[:100]
    assert got[2] == ("", False)


def test_menus_with_one_item_to_a_line_are_removed(spark):
    good = prose(5, 80).replace("\n", " ") + " The end."
    texts = [f"Home\nProducts\nContact us\n{good}", f"{good}\nHome\n\nProducts\n\nFAQ\n\nContact", f"A Title\nBy Someone\n{good}",
             f"{good}\nYes.\nNo.\nWhy?\nWell,", "\n".join(["Home", "Shop", "Help"] * 30)]
    got = by_id(cleaning.judge(corpus(spark, texts)), "cleaned", "kept")
    assert got == {0: (good, True), 1: (good + "\n" * 3, True), 2: (texts[2], True), 3: (texts[3], True), 4: ("", False)}


def test_license_phrases_and_notices(spark):
    texts = ["Intro.\nLicensed under the Apache\nLicense, Version 2.0.\nEnd.", "CC BY cc-by. All rights reserved", None, "",
             "apache version licensed", "GNU General  Public\nLicense"]
    documents = corpus(spark, texts)
    places = by_id(licenses.phrase_places(documents), "n_words", "places")
    assert places == {0: (10, []), 1: (7, [0, 2, 4]), 2: (0, []), 3: (0, []), 4: (3, []), 5: (4, [1])}
    keyed = documents.select("doc_id", licenses.text_key(F.col("text")).alias("text_key"))
    found = keyed.join(licenses.licenses(documents), "text_key")
    assert by_id(found, "label") == {0: "apache-2.0"}


def test_notices_need_the_words_that_name_the_license(spark):
    expected = {
        "Licensed under CC BY 4.0": [], "Licensed under CC BY-NC 4.0": ["cc-by-nc"],
        "Released under the Apache License": [], "Released under the MIT": ["mit"], "Used under the MIT License.": ["mit"],
        "Licensed under the GNU General Public License, version 2": [],
        "Licensed under the GNU Lesser General Public License, version 3": [],
        "Licensed under the GNU General Public License, version 3": ["gpl-3.0"],
        "Wir arbeiten mit Karten. Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    } | {notice: [label] for label, notice, _ in licenses.TEMPLATES}
    documents = corpus(spark, list(expected))
    keyed = documents.select("text", licenses.text_key(F.col("text")).alias("text_key"))
    found = keyed.join(licenses.licenses(documents), "text_key", "left").groupBy("text").agg(F.collect_set("label").alias("labels"))
    assert {row.text: row.labels for row in found.collect()} == expected


def test_winnowing_finds_every_long_shared_run(spark):
    shared = prose(9, winnowing.GRAM + winnowing.WINDOW - 1)
    pairs = [(f"{prose(s, 40)} {shared} {prose(s + 1, 40)}", f"{prose(s + 2, 55)} {shared}") for s in range(20, 50, 3)]
    found = by_id(winnowing.winnow(corpus(spark, [text for pair in pairs for text in pair])), "selected")
    for i in range(len(pairs)):
        assert {s >> 31 for s in found[2 * i]} & {s >> 31 for s in found[2 * i + 1]}
    odd = by_id(winnowing.winnow(corpus(spark, odd_texts())), "selected")
    assert odd[0] == odd[1] == [] and odd[4] == odd[5] and odd[3]


def test_winnowing_finds_a_short_shared_run(spark):
    pairs = [(f"{'a' * i} Qu-iet 7, wh {'b' * i}", f"{'c' * 9} quiet7wh {'d' * i}") for i in range(1, 20)]
    found = by_id(winnowing.winnow(corpus(spark, [text for pair in pairs for text in pair])), "selected")
    for i in range(len(pairs)):
        assert {s >> 31 for s in found[2 * i]} & {s >> 31 for s in found[2 * i + 1]}


def test_half_of_a_short_text_keeps_some_likeness(spark):
    texts = [(prose(s, 8), prose(s, 4) + " " + prose(s + 100, 4)) for s in range(30)] + [("日本語の文章です。とても短い", "日本語の文章です。別の話")]
    pairs = winnowing.winnow(spark.createDataFrame(texts, "one string, two string"), "one", "a")
    alike = winnowing.winnow(pairs, "two", "b").select(winnowing.likeness("a", "b").alias("likeness"))
    assert all(0 < row.likeness < 1 for row in alike.collect())


def test_fingerprints_hold_each_selection_in_six_characters(spark):
    found = winnowing.winnow(corpus(spark, odd_texts())).select("selected", winnowing.fingerprint("selected").alias("written"))
    for row in found.collect():
        digits = base64.b64decode(row.written).hex()
        numbers = [int(digits[i:i + 9], 16) - (3 << 34) for i in range(0, 9 * len(row.selected), 9)]
        at, read = -1, []
        for number in numbers:
            at += 1 + (3 - number % 4 - at - 1) % 4
            read.append((number // 4) * winnowing.PLACES + winnowing.PLACES - 1 - at)
        assert read == row.selected and len(row.written) <= 6 * len(row.selected) + 2


def test_next_row_wraps_around(spark):
    rows = spark.createDataFrame([(i * i * 10**15, str(i)) for i in range(97)], "doc_id bigint, text string")
    got = by_id(winnowing.with_next(rows, "doc_id", {"following": "text"}), "text", "following")
    assert all(int(after) == (int(text) + 1) % 97 for text, after in got.values()) and len(got) == 97
    assert winnowing.with_next(rows.limit(0), "doc_id", {"following": "text"}).count() == 0


def test_secret_patterns_and_hiding(spark):
    # All credentials here are made up for the test.
    texts = ["api_key = 'abcd1234efgh' and token=short", "id AKIA" + "Z9" * 8, "sum " + "0af3" * 10, None, "",
             "token=secret:abcdefghijk", "é PASSWORD: hunter2hunter2"]
    found = by_id(secrets.find_secrets(corpus(spark, texts), {}), "spans")
    assert [[tuple(s) for s in found[i]] for i in range(7)] == [
        [("assign", 0, 23)], [("access", 3, 23)], [("hex", 4, 44)], [], [], [], [("assign", 2, 26)]]
    hidden = by_id(secrets.hide_secrets(corpus(spark, texts), {}), "text")
    assert hidden[0] == "[secret]' and token=short" and hidden[3] is None and hidden[6] == "é [secret]"


def test_automata_learn_formats():
    # Made-up keys: two letters, an underscore and twenty digits.
    keys = [f"sk_{hashlib.md5(str(i).encode()).hexdigest().translate(str.maketrans('abcdef', '012345'))[:20]}" for i in range(300)]
    words = [prose(i, 3).replace(" ", "-").replace("\n", "") for i in range(300)]
    formats = {"assign": Automaton(keys[:250]), "format": Automaton(words)}
    text = f"see {keys[-1]} or {'river-stone-lamp-wind'} today"
    assert [text[s.start:s.end] for s in secrets.secret_spans(text, formats)] == [keys[-1]]


def test_long_examples_teach_no_false_end():
    assert Automaton(["7" * 300] * 100).likelihood("7" * 300) > -10


def test_few_examples_teach_a_format(spark):
    # Made-up keys: two letters, an underscore and thirty digits.
    keys = [f"sk_{int(hashlib.md5(str(i).encode()).hexdigest(), 16) % 10**30:030}" for i in range(9)]
    texts = [f"token = {key}" for key in keys[:8]] + ["river-stone-lamp-wind", "quiet-morning-garden", "letter-paper-bridge", f"see {keys[8]}"]
    documents = corpus(spark, texts)
    found = by_id(secrets.find_secrets(documents, secrets.learn_formats(documents)), "spans")
    assert [[s.kind for s in found[i]] for i in range(12)] == [["assign"]] * 8 + [[], [], [], ["format"]]


@pytest.fixture(scope="module")
def judged(spark, medium):
    return toxicity.corpus_toxicity(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").toPandas()


def test_toxicity_is_right_on_labels_it_never_saw(judged):
    unseen = judged[judged.held_out]
    assert (unseen.predicted == unseen.toxic).mean() > 0.9
    assert unseen[unseen.toxic == 1].predicted.mean() > 0.6
    assert judged.score.between(0, 1).all()


def test_toxicity_without_both_labels_scores_all_texts_alike(spark):
    labelled = spark.createDataFrame([(i, prose(i, 30), 0) for i in range(20)], "id bigint, text string, label int")
    scores = by_id(toxicity.score(corpus(spark, odd_texts()), toxicity.fit(labelled)), "score")
    assert set(scores.values()) == {0.0}
    assert toxicity.fit(labelled.limit(0)).prior == 0.0
