"""DataFrame and Spark session fixtures for the corpus tests."""

import pytest

from claimlens.operators.joins import BROADCAST_SETTING
from claimlens.sources.inputs import records_to_dataframe
from tests.llm.texts import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from strings or dicts, with IDs from 0. ``extra`` adds string columns."""

    def build_documents(rows, session=spark, extra=()):
        defaults = {"lang": "en", "source": "web", **dict.fromkeys(extra, "given")}
        records = (
            {
                "doc_id": doc_id,
                **defaults,
                **(row if isinstance(row, dict) else {"text": row}),
            }
            for doc_id, row in enumerate(rows)
        )
        schema = DOCUMENTS_SCHEMA | dict.fromkeys(extra, "string")
        return records_to_dataframe(session, records, schema).coalesce(2)

    return build_documents
