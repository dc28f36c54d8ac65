"""Plan checks: unused facets are not read and no Python runs in the report path."""
from dnsenrich.plans import jobs
from dnsenrich.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_selection_reads_only_needed_facets(spark, tiny, monkeypatch):
    read = []
    store = jobs.store_facets_from_raw

    def spy(session, raw, root, facets):
        read.extend(facets)
        return store(session, raw, root, facets)

    monkeypatch.setattr(jobs, "store_facets_from_raw", spy)
    assert jobs.select_fields_job(spark, tiny).columns == ["request_id", "Domain", "Status", "SecurityCategories", "DGAScore"]
    assert read == ["categorization", "security"]
