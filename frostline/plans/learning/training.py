"""Training cutoff and model persistence shared by the forecasting jobs."""

from datetime import datetime

from pyspark.ml import PipelineModel

# Models are trained on data before this cutoff and score data from the cutoff onward.
DEFAULT_TRAIN_BEFORE = datetime(2025, 3, 20)


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Overwrite the model at `path` and reload it, so that scoring uses the persisted model."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
