import random

from cohortlab.llm.decontaminate import drop_contaminated, find_benchmark_items, overlap, question_and_answer, text_words


def test_finds_every_item_that_scoring_all_pairs_finds(spark):
    """Items made up for the test, pasted whole, pasted without their answer, or not at all."""
    draw = random.Random(6)
    new = lambda n: " ".join(f"w{int(draw.paretovariate(0.4)) % 4000}" for _ in range(n))
    items = [(i, f"{new(draw.randrange(8, 40))}. {new(6)}.") for i in range(40)]
    docs, want = [], set()
    for i in range(150):
        text = new(draw.randrange(1, 500))
        item, body = draw.choice(items)
        if i % 3 == 0:
            text = f"{text} {body.upper() if i % 2 else body} {new(draw.randrange(300))}"
            want.add((i, item))
        elif i % 3 == 1:
            text = f"{text} {body.split('. ')[0]} {new(50)}"
        docs.append((i, text, "extra"))
    parts = {item: text_words(list(question_and_answer(body))) for item, body in items}
    for (i, *_), words in zip(docs, text_words([text for _, text, _ in docs])):
        for item, (question, answer) in parts.items():
            assert (min(overlap(question, words), overlap(answer, words)) == 1) == ((i, item) in want)
    docs += [(900, None, ""), (901, "", ""), (None, items[3][1], ""), (None, items[3][1], "")]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*items, items[0], (77, None), (78, " ... ")], "item_id long, text string")
    got = [(r.doc_id, r.item_id) for r in find_benchmark_items(table, bench).collect()]
    assert sorted(got, key=repr) == sorted([*want, (None, 3), (None, 3)], key=repr)
    kept = {r.doc_id for r in drop_contaminated(table.where("doc_id is not null"), bench).collect()}
    assert kept == {i for i, *_ in docs if i is not None} - {i for i, _ in want}
    assert find_benchmark_items(table, bench.limit(0)).count() == 0 == find_benchmark_items(table.limit(0), bench).count()


def test_finds_items_whose_words_are_all_common(spark):
    """Made-up items; one of them is in the benchmark six times, in six blocks of the index."""
    copies = [0, 40, 80, 120, 160, 199]
    repeated = "Which river runs past the old mill. The green one."
    items = [(i, repeated if i in copies else " ".join(f"q{i}x{k}" for k in range(9)) + f". a{i}.") for i in range(200)]
    docs = spark.createDataFrame([(1, f"before it {repeated} behind it"), (2, "before it behind it")], "doc_id long, text string")
    got = find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, i) for i in copies]
