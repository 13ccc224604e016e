import pyarrow.parquet as pq

from pricewright.drugs import DRUG_SPEC
from pricewright.plans.feature_tables import write_training_features
from pricewright.queries.inputs import DataFolder


def test_stored_vectors_are_clustered_by_text(spark, catalogue_dir, tmp_path):
    data = DataFolder(spark, catalogue_dir)
    features_df, _ = write_training_features(
        data["drugs_train"], data.lookups, str(tmp_path)
    )
    n_pairs = data.training.select(*DRUG_SPEC.texts).distinct().count()
    text_offset = len(DRUG_SPEC.numeric) + len(DRUG_SPEC.categories)
    for uri in features_df.inputFiles():
        file = pq.ParquetFile(uri.removeprefix("file://"))
        text_vectors = [
            vector["values"][text_offset:]
            for vector in file.read()["features"].to_pylist()
        ]
        assert (
            sum(prev != curr for prev, curr in zip(text_vectors, text_vectors[1:]))
            < n_pairs
        )
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"
