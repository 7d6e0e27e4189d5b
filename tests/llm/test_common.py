"""Draws by hash keep their share however small it is."""

from pyspark.sql import functions as F

from kernelhouse.llm import language
from kernelhouse.llm.common import uniform


def test_small_shares_still_draw(spark):
    drawn = spark.range(20_000_000).agg(F.count_if(uniform("id") < 3e-7).alias("few"), F.count_if(uniform("id") < 0.25).alias("quarter")).first()
    assert 1 <= drawn.few <= 20
    assert abs(drawn.quarter - 5_000_000) < 20_000


def test_number_forms_are_no_letters(spark):
    texts = [(1, "½ ² ①"), (2, "½ is a half"), (3, None), (4, "12 _ 7")]
    learned = language.learn_languages(spark.createDataFrame([(1, "this is english text", "en")], "doc_id long, text string, lang string"))
    got = language.identify_languages(spark.createDataFrame(texts, "doc_id long, text string"), learned).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "und", 2: "en", 3: "und", 4: "und"}
