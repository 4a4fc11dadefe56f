"""DataFrame transformations for each pipeline layer, from source feed to gold."""
