"""Page texts, chat formatting, packing and token counts."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from riffhouse.llm import html_text, packing, tokens

from .conftest import frame, prose

FOLDER = os.environ["TOKENIZER_DIR"]


def test_main_text_without_surroundings():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><a>Menu</a></nav>
    <div class="cookie-notice"><p>We use cookies</p></div><article><header><h1>Title &amp; more</h1></header>
    <p>First <b>bold</b>\n  text<br>goes on.<p>Short.</p><script>var x = "</p>"</script><form>Sign up</form>
    <div class="ad">Buy</div><ul><li>One<li>Two</ul><section id="comments"><p>Great post!</p></section></article>
    <aside>Related</aside><footer>&copy; site</footer></body></html>"""
    assert html_text.main_text(page) == "Title & more\nFirst bold text goes on.\nShort.\nOne\nTwo"
    assert html_text.main_text("<div class=menu>Menu</div><p>Only text &lt;here&gt;") == "Only text <here>"
    assert html_text.main_text("") == html_text.main_text("<nav>x</nav><!-- <p>y</p>") == ""


def test_page_text_around_adverts_and_teasers():
    first, last = "A long first part. " * 20, "A short end."
    advert = "<div class='ad'><p>Buy</p><p>this</p><p>now</p><p>!</p></div>"
    assert html_text.main_text(f"<div><p>{first}</p>{advert}<p>{last}</p></div>") == f"{first.strip()}\n{last}"
    teaser = "<article>Read this too</article>"
    assert html_text.main_text(f"<div><p>{first}</p></div>{teaser}").startswith(first.strip())
    assert html_text.main_text(f"<article>{first}</article><p>Imprint</p>") == first.strip()


def test_packing_is_an_exact_round_trip(odd, odd_rows):
    file = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack(odd, file).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    assert all(r.length.bit_count() == 1 and r.length <= 4096 and len(r.ids) == 4 * r.length for r in rows)
    for doc_id, text in [(i, t) for i, t, _ in odd_rows if i in (1, 5, 7, 9, 11)]:
        ids = np.frombuffer(b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)), "<u4")
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_pipeline_lays_sequences_out_by_length(spark, tmp_path):
    frame(spark, [(i, prose(i, 30 + 9 * i), "a") for i in range(12)]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", prose(99, 20))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    files = sequences.groupBy(F.input_file_name().alias("file")).agg(F.collect_set("length").alias("lengths"), F.count("*").alias("n")).collect()
    assert len(files) > 1 and all(len(r.lengths) == 1 for r in files)
    rows = sequences.collect()
    assert {r.doc_id for r in rows} == set(range(12)) and "bucket" not in sequences.columns
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())


STRANGE = ["", " ", "a ", "  x  y ", "it's <|endoftext|> don't ΑΣ. x́ İx tab\tb\r\nc\x85d　e ▁ a▁b \x00 ①½ 'start", "a" * 5000]


def test_token_ids_and_counts_equal_the_libraries(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT", 3)  # forget often
    words = tokens.WordIds(os.path.join(FOLDER, "word_bpe_49k.json"))
    pieces = tokens.PieceCounts(os.path.join(FOLDER, "piece_bpe_32k.model"))
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    for text in STRANGE * 2:
        assert next(words.encode([text])).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
        assert pieces.count(text) == len(model.encode(text))


def test_empty_tables(spark, empty):
    assert packing.pack(empty, os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0
    assert tokens.count_tokens(empty.select("doc_id", "text"), os.path.join(FOLDER, "piece_bpe_32k.model")).count() == 0
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pipeline_takes_odd_and_empty_tables(spark, odd, empty, tmp_path):
    spark.createDataFrame([(1, "a passage of a benchmark"), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/odd/benchmark.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/empty/benchmark.parquet")
    odd.write.parquet(f"{tmp_path}/odd/documents.parquet")
    empty.write.parquet(f"{tmp_path}/empty/documents.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/odd")
    kept = {r.doc_id for r in found.collect()}
    assert {1, 3, 9} <= kept <= {1, 3, 4, 9, 12, None}  # of the copies, the first
    nothing = corpus_pipeline.run(spark, f"{tmp_path}/empty")
    assert nothing.count() == 0 and nothing.columns == found.columns
