"""Models trained on the archive: risk levels, topics, place-name recognition, word similarity and post volume."""
