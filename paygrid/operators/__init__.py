"""Table-level jobs: DataFrames in, DataFrames (or fitted models) out."""
