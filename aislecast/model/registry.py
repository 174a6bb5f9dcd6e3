"""Model registry: save and load models in a warehouse, and track the serving model."""

from aislecast.model.demand import DemandModel
from aislecast.sources.warehouse import Warehouse


def save_model(warehouse: Warehouse, model: DemandModel) -> str:
    """Save the model's encoding, trees and settings, and return its name. This does not promote it to serving."""
    return warehouse.models.publish(model.save).name


def load_model(warehouse: Warehouse, name: str | None = None) -> DemandModel:
    """Load the named model from its saved files, defaulting to the serving model."""
    version = warehouse.models.named(name or get_serving_model_name(warehouse))
    return DemandModel.load(warehouse.spark, version.path, version.note)


def set_serving_model(warehouse: Warehouse, name: str) -> None:
    """Atomically promote a saved model to serving. Pass an earlier model's name to roll back."""
    warehouse.serving.record({"model": warehouse.models.named(name).name})


def get_serving_model_name(warehouse: Warehouse) -> str:
    """Return the name of the current serving model."""
    return warehouse.serving.current().note["model"]
