import re
from collections import Counter

from panelflow.llm.jobs import quality_rules
from panelflow.llm.quality import judge_quality

from .texts import ODD, frame, prose


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    triples = list(zip(words, words[1:], words[2:]))
    often, covered = Counter(triples), set()
    for i, triple in enumerate(triples):
        if often[triple] > 1:
            covered |= {i, i + 1, i + 2}
    failed = len(words) < 50 or 2 * len(covered) > len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def judged(docs, **limits):
    return judge_quality(docs, **limits).select("document.doc_id", "quality.*").collect()


def test_measures_equal_a_plain_count(spark):
    texts = [*ODD, "a b c a b c a b c", "x#y <b>|\n" * 9, *(prose(i, lines=20, words=i) for i in range(1, 12))]
    rows = judged(frame(spark, texts))
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:7] == measures(texts[row.doc_id])


def test_lines_that_many_documents_share_deplete_a_document(spark):
    menu = prose(77, lines=7, words=11)
    whole = [prose(i) for i in range(30)]
    with_menu = [menu + "\n" + text for text in whole]
    only_menu = menu + "\nOne line of its own is here."
    rows = {r.doc_id: r for r in judged(frame(spark, [*with_menu, only_menu]))}
    assert all(rows[i].kept and rows[i].common_words == 77 for i in range(30))
    assert all(rows[i].own_text == whole[i] for i in range(30))
    assert not rows[30].kept and not rows[30].base_failed


def test_pages_of_mostly_boilerplate_are_rejected(spark):
    frames = []
    for host, lines in (("a", 24), ("b", 32)):
        shared = prose(50 + lines, lines=lines)
        frames.append(frame(spark, [shared + "\n" + prose(100 * lines + i) for i in range(60)], host=host))
    rows = judged(frames[0].union(frames[1]))
    assert len(rows) == 120 and not any(row.kept or row.base_failed for row in rows)


def test_copies_of_one_page_leave_its_menu_common(spark):
    menu = prose(77, lines=7, words=11)
    pages = [menu + "\n" + prose(i) for i in range(30)]
    assert all(row.common_words == 77 for row in judged(frame(spark, pages + pages[:1] * 500)))


def test_copies_are_not_boilerplate(spark):
    near = [prose(1) + f" Edited {i}." for i in range(40)]
    assert all(row.kept for row in judged(frame(spark, [prose(2)] * 40 + near)))


def test_null_hosts_and_empty_tables(spark):
    assert judged(frame(spark, [])) == []
    assert [r.kept for r in judged(frame(spark, [prose(3)] * 2, ids=[None, None], host=None))] == [True, True]


def joined_columns(judged):
    """The schema of the join that adds the common lines to the documents, as JSON."""
    plan = judged._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().apply(0)
    return plan.schema().json()


def test_measures_are_joined_without_texts(spark, tmp_path):
    menu = prose(77, lines=7, words=11)
    docs = frame(spark, [*ODD, *(menu + "\n" + prose(i) for i in range(30))])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    measures = quality_rules(spark, str(tmp_path))
    assert '"text"' not in joined_columns(measures)
    whole = judge_quality(docs).select("document.doc_id", "quality.*").select(measures.columns)
    assert sorted(measures.collect()) == sorted(whole.collect())


def test_texts_are_joined_once(spark):
    judged = judge_quality(frame(spark, [prose(1)])).select("document.*", "quality.own_text")
    assert joined_columns(judged).count('"text"') == 1
