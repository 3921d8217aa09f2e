from tests.fixtures import as_if_large, data_dir, duck, spark

__all__ = ["as_if_large", "data_dir", "duck", "spark"]
