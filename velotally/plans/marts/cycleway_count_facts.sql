-- uses: count_facts
SELECT * EXCLUDE (programme, source_file, loaded_at) FROM count_facts WHERE programme = 'cycleways'
