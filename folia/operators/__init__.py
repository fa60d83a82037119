"""DataFrame -> DataFrame operators over manifests, images, scores and runs."""
