FROM model_versions WHERE stage = 'Production' ORDER BY version_no DESC LIMIT 1
