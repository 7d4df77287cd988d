from pyspark.ml.feature import StopWordsRemover

from mailspark.functions.stopwords import ENGLISH_STOP_WORDS


def test_constant_equals_installed_list(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181
    assert "please" not in ENGLISH_STOP_WORDS and "also" not in ENGLISH_STOP_WORDS
