"""Operators on texts against plain versions of what they compute. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from amity.llm import language_id, license_scan, packing, repeated_passages, streaming_bpe, text_duplicates, token_files
from amity.llm.elias_fano import EliasFano, encode
from amity.llm.main_text import main_text

SCHEMA = "doc_id long, text string, lang string, id string, text_a string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "   ", "one", "!?", "ÄÖ é́   x\xa0\n y", "the <|endoftext|> end", "the  the\tthe\n" * 300]


def _texts() -> list[str | None]:
    """Random prose with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeinorst", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    passage, texts = prose(60), []
    for _ in range(12):
        words = prose(rng.randint(30, 200))
        near = list(words)
        near[len(near) // 2] = "Changed"
        texts += [" ".join(words), " ".join(words).upper(), " ".join(near), " ".join(prose(40) + passage + prose(20))]
    return texts + ODD + ODD


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "x", "y") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1, 2, 3], sorted(random.Random(1).choices(range(10**9), k=1500))])
def test_elias_fano_round_trip(values):
    read = EliasFano(encode(np.array(values)))
    assert (read.all().tolist() if values else []) == values
    assert [read.select(i) for i in range(len(values))] == values


def test_token_files_round_trip(spark, docs, empty, scratch_dir):
    path = _tokenizer("byte_bpe_50k.json")
    with_null = docs.select("doc_id", "text").union(spark.createDataFrame([(None, "no id")], "doc_id long, text string"))
    token_files.write_token_files(with_null, f"{scratch_dir}/files", path, file_tokens=500)
    read = sorted(token_files.read_token_files(spark, f"{scratch_dir}/files").collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(path), 0
    for row, (doc_id, text) in zip(read, [(None, "no id"), *enumerate(_texts())], strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, _ids(row.ids)) == (doc_id, start, ids)
        start += len(ids)
    token_files.write_token_files(empty, f"{scratch_dir}/none", path)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_packing_holds_every_id_once(docs, empty):
    path = _tokenizer("byte_bpe_50k.json")
    plain, pieces, sequences = Tokenizer.from_file(path), {}, {}
    for row in packing.pack_documents(docs, path, length=128).collect():
        pieces.setdefault(row.doc_id, []).append((row.start, _ids(row.ids)))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, text in enumerate(_texts()):
        ids = [i for _, part in sorted(pieces[doc_id]) for i in part]
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert packing.pack_documents(empty, path).count() == 0


def test_streamed_encoding_equals_the_tokenizer(docs, empty):
    path = _tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    for row in streaming_bpe.encode_and_decode(docs, path).collect():
        ids = plain.encode(_texts()[row.doc_id] or "", add_special_tokens=False).ids
        assert _ids(row.ids) == ids and row.decoded == plain.decode(ids, skip_special_tokens=False)
    assert streaming_bpe.encode_and_decode(empty, path).count() == 0


def test_long_word_is_encoded_within_the_lookahead():
    bpe = streaming_bpe.read_tokenizer(_tokenizer("word_bpe_49k.json"))
    word = "".join(random.Random(2).choices("thean", k=5000))
    encoder, tokens = streaming_bpe.StreamingEncoder(bpe.merges), []
    for at in range(0, len(word), 7):
        tokens += encoder.feed(word[at : at + 7])
        assert len(encoder._kept) <= 3 * (bpe.merges.lookahead + 1)
    tokens += encoder.finish()
    assert tokens == streaming_bpe.merge([*word[:-1], word[-1] + bpe.merges.ending], bpe.merges.ranks)


def test_decoder_joins_split_characters():
    decoder = streaming_bpe.StreamingDecoder(["Ã", "©", "a</w>"], letters=True, ending="</w>")
    assert decoder.feed([0]) == "" and decoder.feed([1, 2]) == "éa " and decoder.feed([0]) + decoder.finish() == "�"


def test_near_duplicates_equal_brute_force(docs, empty):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for text in _texts():
        words = WORD.findall((text or "").translate(fold))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for b, other in enumerate(sets):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & other) >= 75 * len(sets[a] | other):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in text_duplicates.link_texts(docs).collect()}
    assert found == {i: (len(own), group[i]) for i, own in enumerate(sets)}
    assert text_duplicates.link_texts(empty).count() == 0


def test_similar_texts_link_where_all_their_buckets_have_a_smaller_id(spark):
    """Shortened copies of a text are in all its buckets, but not similar enough to it; its extended copy is."""
    rows, want = [], {}
    # With these seeds the signatures of text and copy agree by chance, in their last bytes only, before the first shared band.
    for seed in (170, 424, 1213):
        pick, first = random.Random(seed), len(rows)
        words = [f"w{pick.randrange(10**6)}" for _ in range(260)]
        cuts = [[w for i, w in enumerate(words[:200]) if (i - at) % 200 >= 60] for at in range(0, 200, 5)]
        rows += [(first + i, " ".join(own)) for i, own in enumerate([*cuts, words[:200], words])]
        want |= {first + i: first + min(i, 40) // 40 * 40 for i in range(42)}
    linked = text_duplicates.link_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in linked.collect()} == want


def test_repeated_passages_equal_brute_force(docs, empty):
    seen, want = set(), {}
    for doc_id, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        marked = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                marked[i : i + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(word for word, gone in zip(words, marked, strict=True) if not gone)
        want[doc_id] = (len(words), sum(marked), kept)
    found = repeated_passages.remove_repeated_passages(docs)
    assert found.columns == [*docs.columns, "passages"]
    assert {r.doc_id: tuple(r.passages) for r in found.collect()} == want
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(3)
    write = lambda letters: " ".join("".join(rng.choices(letters, k=4)) for _ in range(60))
    rows = [(i, write("abcde" if i % 2 else "cdefg"), "one" if i % 2 else "two") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.filter("doc_id < 30"))
    held_out = docs.filter("doc_id >= 30")
    assert {r[0] for r in held_out.select(model.predict(held_out["text"])["lang"] == held_out["lang"]).collect()} == {True}
    odd = spark.createDataFrame([(t,) for t in (None, "", "12 !?")], "text string")
    assert {tuple(r[0]) for r in odd.select(model.predict(odd["text"])).collect()} == {("und", 0.0)}
    nothing = language_id.learn_languages(empty)
    assert {r[0].lang for r in docs.select(nothing.predict(docs["text"])).collect()} == {"und"}


def test_license_notices(spark, empty):
    texts = [
        "x Released under the MIT-License. mit license",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "the license of mit",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert [tuple(place) for place in rows[0].places] == [("mit", 4), ("mit", 6)]
    assert {p.label for p in rows[1].places} == {"gpl"} and {s.label for s in rows[1].spans} == {"gpl"}
    assert rows[2].spans == [] and rows[3].places == [] and rows[4].n_words == 0
    assert license_scan.scan_licenses(empty).count() == 0


def test_main_text():
    page = (
        "<html><head><title>T</title><script>x='<p>'</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div>"
        "<article><h1>Head&amp;line</h1><p>One <b>two<br>three<p>short</article><div id=comments><p>Nice</p></div>"
        "<footer>&copy;</footer></body></html>"
    )
    assert main_text(page) == "Head&line\n\nOne two three\n\nshort"
    assert [main_text(html) for html in (None, "", "<nav>x</nav>", "a  b")] == ["", "", "", "a b"]


def test_main_text_of_pages_without_an_article():
    long = "This paragraph is long enough to hold the text of a page, as its two neighbours are not."
    page = (
        f"<body><div>My site</div><nav>Home</nav><h1>Headline</h1><p>Short.</p><p>Shorter.</p><div>{long}</div><p class='market-share'>Half."
        f"</p><div class='share-buttons'>Share</div><p>{long}</p><p>End.</p><footer>Terms</footer><div>Powered by hand</div></body>"
    )
    assert main_text(page).split("\n\n") == ["Headline", "Short.", "Shorter.", long, "Half.", long, "End."]
    assert main_text("<h1>Head</h1><p>One.</p><p>Two.</p>") == "Head\n\nOne.\n\nTwo."
    assert main_text(f"<article><p class='market-share'>Half.</p><p>{long}</p><div id='siteComments'>Nice</div></article>") == f"Half.\n\n{long}"


def test_super_minhash_estimates_similarity():
    from amity.llm.super_minhash import signatures

    elements = np.random.default_rng(1).integers(0, 1 << 63, 300).astype(np.uint64)
    owner = np.repeat([0, 1], [200, 200])
    one, other = signatures(owner, np.concatenate([elements[:200], elements[100:]]), 2, 2000)
    assert abs((one == other).mean() - 1 / 3) < 0.05


def test_odd_texts_as_arrow_arrays():
    from amity.llm.word_arrays import NOT_SPACE, find_words, text_blocks

    column = pa.array(["x", *_texts()], pa.string()).slice(1)
    found = []
    for texts in text_blocks(column, 500):
        words = find_words(texts, NOT_SPACE)
        raw = texts.data.tobytes()
        found += [(texts.first_row + t, raw[a:b].decode()) for t, a, b in zip(words.text, words.start, words.end, strict=True)]
    assert found == [(i, word) for i, text in enumerate(_texts()) for word in WORD.findall(text or "")]
