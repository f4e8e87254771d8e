-- uses: feature_pairs
SELECT scope, feature_a, feature_b, pearson AS abs_r FROM feature_pairs
