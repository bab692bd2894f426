from unirec.plans.context import SourceBuild


def cleaned_places(spark, source_dir):
    return SourceBuild(spark, source_dir).places()
