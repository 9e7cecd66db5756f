"""Language, toxicity, quality and page extraction on made-up rows, and the whole pipeline."""

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tidewatch.llm.extraction import extract_main_text, main_text
from tidewatch.llm.language import identify_languages, train_language_model
from tidewatch.llm.quality import judge_quality, text_counts
from tidewatch.llm.toxicity import score_toxicity, train_toxicity_model
from tidewatch.sources.tables import read_table

COMMON = {"en": "the of and to in that is was for it with as his on be at by had not are but from or have".split(),
          "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an".split(),
          "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il".split()}


def _texts(n, extra=lambda k, rng: []):
    rng = random.Random(8)
    for k in range(n):
        lang = rng.choice(list(COMMON))
        words = [rng.choice(COMMON[lang]) for _ in range(rng.randint(20, 60))] + extra(k, rng)
        rng.shuffle(words)
        yield k, " ".join(words), lang


def test_language_of_unseen_texts(spark, odd_documents, no_documents):
    frame = spark.createDataFrame(list(_texts(400)), "doc_id long, text string, label string")
    model = train_language_model(frame.where("doc_id % 4 != 0"))
    held = identify_languages(frame.where("doc_id % 4 = 0"), model)
    assert held.where("lang_pred = label and lang_accepted").count() >= 0.97 * held.count()
    odd = identify_languages(odd_documents, model)
    assert odd.where("text is null or doc_id in (3, 4, 7)").where("lang_pred = 'und' and not lang_accepted").count() == 5
    assert odd.count() == odd_documents.count() and identify_languages(no_documents, model).count() == 0
    none = train_language_model(no_documents.withColumn("label", F.col("lang")))
    assert {r["lang_pred"] for r in identify_languages(odd_documents, none).collect()} == {"und"}


def test_unknown_languages_are_rejected(spark):
    """Learned from few documents of their own languages; the other texts are a well-known sentence and made-up ones."""
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").where("text IS NOT NULL AND lang IS NOT NULL")
    model = train_language_model(docs.where("doc_id % 4 <> 2").select("doc_id", "text", F.col("lang").alias("label")))
    kept = identify_languages(docs.where("doc_id % 4 = 2"), model)
    assert kept.where("lang_accepted").count() >= 0.99 * kept.count()
    foreign = (
            "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Wczoraj poszedłem do sklepu po chleb.",
            "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Eilen menin kauppaan ostamaan leipää.",
            "Minden emberi lény szabadon születik és egyenlő méltósága és joga van. Tegnap elmentem a boltba kenyérért.",
            "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。",
            "Все люди рождаются свободными и равными в своем достоинстве и правах.")
    assert sum(not model.identify(text)[2] for text in foreign) >= 4
    assert model.identify("½ ½ ² 12")[0] == "und"


def test_toxic_words_in_unseen_spellings(spark, odd_documents):
    # Harmless stand-ins for insults, misspelt in the texts that are held out.
    def insult(k, rng):
        word = rng.choice(["blockhead", "nincompoop"])
        return [word if k % 4 else word[:-1] + "z"] * 2 if k % 3 == 0 else []

    rows = [(k, text, int(k % 3 == 0)) for k, text, _ in _texts(600, insult)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    train = frame.where("doc_id % 4 != 0")
    model = train_toxicity_model(train, train.select("doc_id", "label"))
    held = score_toxicity(frame.where("doc_id % 4 = 0"), model)
    assert held.where((F.col("toxicity") >= 0.5) == (F.col("label") == 1)).count() >= 0.95 * held.count()
    assert score_toxicity(odd_documents, model).where("toxicity between 0 and 1").count() == odd_documents.count()
    assert train_toxicity_model(train, train.where("label = 0").select("doc_id", "label")) is None


def test_text_counts_equal_brute_force():
    for text in ("a b c a b c d", "x x x x", "one two", "a b\n\na b\n \n# $5 & <b>\na b", "é ü \x0b a", "p q r s p q t"):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert text_counts(text) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                     len(lines), len(lines) - len(set(lines)), len(again)), text


def test_limits_follow_the_group(spark, odd_documents, no_documents):
    # The second source is full of symbols by nature; in the first, they are odd.
    rng = random.Random(9)
    rows = []
    for k in range(1200):
        words = ["".join(rng.choice("abcdef") for _ in range(5)) for _ in range(80)]
        if k % 2 or k == 600:
            words = [w + "$" if rng.random() < 0.8 else w for w in words]
        rows.append((k, " ".join(words), "en", "prices" if k % 2 else "prose"))
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in got.where("not kept").collect()] == [600]
    odd = judge_quality(odd_documents)
    assert odd.count() == odd_documents.count()
    assert odd.where("n_words < 50 and (kept or not base_failed)").count() == 0
    assert judge_quality(no_documents).count() == 0


def test_each_quality_limit_rejects(spark):
    """Made-up prose of a large and a very small source, with one document per limit that passes the fixed rules."""
    rng = random.Random(3)

    def line(n=12):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(4, 6))) for _ in range(n))

    rows = [(k, "\n".join(line() for _ in range(10)), "en", "small" if k % 40 == 0 else "large") for k in range(800)]
    short, long = [line(2) for _ in range(9)], [line(30) for _ in range(4)]
    again = line(40)
    odd = {"word_length": " ".join(w * 3 for w in line(80).split()), "symbol_share": " ".join(f"{w}#" for w in line(80).split()),
           "dup_line_share": "\n".join(long + short + short), "repeat_share": f"{again} {line(110)} {again}"}
    rows += [(1000 + k, text, "en", ("large", "small")[k // 4]) for k, text in enumerate([*odd.values()] * 2)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    rejected = {r["doc_id"]: r["unusual"] for r in got.where("not kept and not base_failed").collect()}
    planted = [r[0] for r in rows[800:]]
    assert sorted(rejected) == planted
    assert all(name in rejected[doc_id] for doc_id, name in zip(planted, [*odd, *odd], strict=True))


def test_article_without_its_surroundings(spark):
    first = "The river rose in the night, and by the morning it was over the road that leads to the old mill."
    page = f"""<html><head><title>No</title><style>p{{}}</style></head><body><header>Site</header>
      <div class="cookie-notice">We use cookies on all of the pages that you read here, and you have to accept.</div>
      <ul><li><a href=/>Home</a><li><a href=/x>News of the day</a></ul>
      <div id=content><h1>Flood</h1><p>{first}<p>Yes &amp; no,&nbsp;<b>no</b>body\n knew.<!-- x --></div>
      <form><p>Write to us about the things that you have seen and that we should know of.</p></form>
      <section class="comments"><p>This is what I think of the whole thing, and it is not good at all.</p></section>
      <script>var a = "<p>the</p>";</script><footer>&copy; the site</footer></body>"""
    assert main_text(page) == f"Flood {first} Yes & no, nobody knew."
    assert main_text("<nav>the menu<article><p>Short.</p></article>") == "Short."
    rows = [(1, "u", None), (1, "u", None), (None, None, ""), (2, "v", "<p"), (3, "w", "a < b")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert got.count() == 5 and got.where("text = '' and n_chars = 0").count() >= 3


def test_comments_teasers_and_other_languages():
    """Made-up pages: articles that are comments or lie in a sidebar, link-rich text, a language without known stop words."""
    text = "The bridge was closed for the whole of the week, as the river had risen to the height of the road."
    linked = "It is the <a href=/a>third closure of the bridge this year</a>, says <a href=/b>the city council</a> in a note."
    page = f"""<body><main><article><h1>Bridge</h1><p>{text}</p><p>{linked}</p><div class="search-results-note"><p>Seen on Monday.</p></div>
      <ul><li><a href=/1>More of the news from the region</a></li></ul></article>
      <article class="comment"><p>I have been there and it is not as bad as all of you say that it is.</p></article></main>
      <aside><article><p>Read this story about the man who had a boat and what he did with it.</p></article></aside></body>"""
    assert main_text(page).startswith(f"Bridge {text} It is the third closure")
    assert "Seen on Monday." in main_text(page)
    assert not re.search("not as bad|had a boat", main_text(page))
    polish = "Most zamknięto na cały tydzień, ponieważ rzeka podniosła się do poziomu drogi prowadzącej do starego młyna."
    assert main_text(f"<div><a href=/>Strona</a></div><div><p>{polish}</p><p>{polish}</p></div>") == f"{polish} {polish}"


def test_a_very_long_page(spark):
    line = "It was the best of the lines that were in the book, and it was one of very many lines. "
    page = "<article>" + f"<p>{line}</p>" * 30_000 + "</article><footer>end</footer>"
    frame = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert extract_main_text(frame).first()["n_chars"] == 30_000 * len(line) - 1
    assert extract_main_text(frame.limit(0)).count() == 0


def test_pipeline_stages_hand_on_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = docs = read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.simpleString() == documents.schema.simpleString()
        docs = docs.checkpoint()
        assert docs.count() > 0.5 * documents.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
