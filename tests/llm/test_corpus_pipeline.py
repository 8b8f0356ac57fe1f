"""The whole pipeline over made-up documents of two languages with copies, leaks and unknown languages."""

from made_texts import prose

import corpus_pipeline

SYLLABLES = {"aa": "an der lo mi ta res un vel", "bb": "quo ip zet gru fex wob yk"}


def test_only_clean_documents_are_packed(spark, tmp_path):
    rows = [(i, prose(i, 60 + i % 40, SYLLABLES[lang]), lang, "made", 0) for i in range(300) for lang in [("aa", "bb")[i % 2]]]
    item = prose(900, 30, SYLLABLES["aa"])
    words = rows[1][1].split()
    odd = {
        400: rows[0][1] + " ", 401: " ".join([*words[:30], "quo", *words[31:]]) + " zet", 402: f"{prose(901, 50, SYLLABLES['aa'])} {item}",
        403: "жщъыэ " * 80, 404: None,
    }
    table = spark.createDataFrame(rows + [(i, text, None, None, None) for i, text in odd.items()],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Of exact copies the longer text stays; of near copies the smaller id.
    assert packed == set(range(1, 300)) | {400}
