import pytest

from mailspark.operators import duplicates, stored_models, text
from mailspark.plans import queries as Q
from mailspark.sources import listing
from tests.sqlcheck import assert_same

CASES = [
    (Q.latest_file_version, listing.LATEST_FILE_VERSION_SQL),
    (Q.path_attributes, listing.PATH_ATTRIBUTES_SQL),
    (Q.exact_duplicate_files, duplicates.EXACT_DUPLICATE_FILES_SQL),
    (Q.clean_stop_lists, text.CLEAN_STOP_LISTS_SQL),
    (Q.describe_topics, stored_models.DESCRIBE_STORED_TOPICS_SQL),
    (Q.topic_terms, stored_models.STORED_TOPIC_TERMS_SQL),
    (Q.term_home_topics, stored_models.TERM_HOME_TOPICS_SQL),
    (Q.topic_similarity, stored_models.TOPIC_SIMILARITY_SQL),
    (Q.model_iteration_stats, stored_models.MODEL_ITERATION_STATS_SQL),
    (Q.load_topic_model, stored_models.VALIDATE_MODELS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    assert_same(query(spark, d), d, sql)
