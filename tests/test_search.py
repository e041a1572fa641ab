import random

import pytest
from catalogkit.operators.matching import TitleIndex
from catalogkit.operators.substring_index import build_index, search_index
from tests.samples import folded, like, collect_sorted_rows


@pytest.mark.parametrize("n_first", [1, 3])
def test_indexed_search_matches_full_scan(spark, like_a_cluster, n_first):
    rng = random.Random(n_first)
    titles = [
        (f"s{n}", "".join(rng.choices("aÁb %🎬", k=rng.randint(0, 14))))
        for n in range(200)
    ]
    titles += [(f"copy{n}", "abab abab") for n in range(100)]
    terms = {
        "".join(rng.choices("aaAb %_\\🎬", k=rng.randint(0, 6))) for _ in range(300)
    }
    terms |= {title[1:] for _, title in titles[:80]} | {
        "_" * size for size in range(17)
    }

    index = TitleIndex.build(
        spark.createDataFrame(titles, "show_id string, title string"), n_first
    )
    actual_df = index.answer(
        spark.createDataFrame([(term,) for term in terms], "term string"), "term"
    )

    sorted_titles = sorted((folded(title), key) for key, title in titles)
    hits = {
        term: [key for text, key in sorted_titles if like(f"%{folded(term)}%", text)]
        for term in terms
    }
    assert collect_sorted_rows(actual_df) == sorted(
        ((term, len(keys), keys[:n_first]) for term, keys in hits.items()), key=repr
    )
