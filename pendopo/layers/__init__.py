"""The medallion layers: landing, and the pure transformations to bronze, silver and gold."""
