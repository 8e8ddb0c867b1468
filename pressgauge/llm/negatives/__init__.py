"""Hard negative mining on labelled vectors for contrastive training."""
