"""Benchmark decontamination: detect quoted or paraphrased benchmark items in a corpus."""
