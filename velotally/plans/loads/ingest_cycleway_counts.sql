-- uses: delivered_counts
SELECT * EXCLUDE programme FROM delivered_counts WHERE programme = 'cycleways'
