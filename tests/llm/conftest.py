import pytest

from tests.llm.corpora import make_edge_case_documents, generate_text, write_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    html = "<p>é</p>".ljust(999)
    large_text = generate_text(7, 300_000)
    pages = [
        *(
            (page_id, f"https://example.org/{page_id}", html)
            for page_id in (1, 3, 3, None)
        ),
        *(
            (page_id, "https://example.org/a b\r\nX: y", html[:-1])
            for page_id in (4, 5)
        ),
        *((None, None, html + "\r\n\r\nWARC/1.1\r\n") for _ in range(2)),
        (6, "", None),
        (7, "https://example.org/ü", ""),
        (8, None, large_text),
        (-9, None, large_text),
    ]
    labels = [
        (4, 1),
        (4, 1),
        (6, 1),
        (7, 1),
        (7, 0),
        (9, 0),
        (10, 0),
        (None, 1),
        (8,),
        (99, 1),
    ]
    leaked_text = " ".join(generate_text(2, 90).split()[10:40])
    benchmark = [(1, leaked_text), (2, None), (3, "?!"), (None, "你好 e")]
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_edge_case_documents(),
        pages=pages,
        labels=labels,
        benchmark=benchmark,
    )


@pytest.fixture(scope="session", params=["given", "odd", "empty"])
def corpus_dir(request: pytest.FixtureRequest, odd_dir: str, tmp_path_factory) -> str:
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty-corpus"))
    return odd_dir if request.param == "odd" else data_dir("sf0.01")
