import pytest

from sparkrefine.workspace import materialize
from tests.llm import corpus


@pytest.fixture(scope="session", params=["odd", "empty", "blank"])
def rows(request):
    """Parametrize over edge-case rows, empty input, and rows with null or blank text."""
    return {
        "odd": corpus.make_edge_case_rows(),
        "empty": [],
        "blank": [(1, None), (2, " ")],
    }[request.param]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return materialize(corpus.documents(spark, rows), "test-documents")
