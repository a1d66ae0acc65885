"""Jobs built from the operators: loaders, marts, reports, search, quality
checks and exports. Each is a function of DataFrames returning a DataFrame."""
