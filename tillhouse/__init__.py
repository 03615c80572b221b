"""Bronze, Silver and Gold e-commerce data pipelines, built on plain PySpark and Parquet."""

from tillhouse.config import Config, load_config
from tillhouse.session import build_session
from tillhouse.storage.lakehouse import Lakehouse

__all__ = ["Config", "Lakehouse", "build_session", "load_config"]
