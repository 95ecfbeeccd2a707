"""Declared schemas for the raw tables. Timestamps are timezone-naive and stored in UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_STRING_ARRAY = ArrayType(StringType())
_MONEY = DecimalType(12, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _get_column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


# The standard columns of an incoming sales file.
SALES_FILE_SCHEMA = _schema(
    id=LongType(),
    title=_STRING,
    price=_MONEY,
    sales=IntegerType(),
    free_shipping=BooleanType(),
    rating=DoubleType(),
)

# A scraped article. Both source sites share this schema.
ARTICLE_SCHEMA = _schema(
    url=_STRING,
    headline=_STRING,
    datepublished=_STRING,
    text=_STRING,
    capabilities=_STRING_ARRAY,
    lawyer_link=_STRING_ARRAY,
    lawyer_names=_STRING_ARRAY,
)

# A single record in a crawled profile document.
PROFILE_SCHEMA = _schema(
    id=_STRING,
    url=_STRING,
    name=_STRING,
    job_title=_STRING,
    email=_STRING,
    admitted=IntegerType(),
    bio=_STRING,
    locations=_STRING_ARRAY,
    practices=_STRING_ARRAY,
    awards=_STRING_ARRAY,
)

TABLE_SCHEMAS = {
    "listing_rows": _schema(**_get_column_types(SALES_FILE_SCHEMA), file_id=LongType()),
    "listing_files": _schema(
        file_id=LongType(),
        file_name=_STRING,
        batch_day=_STRING,
        file_columns=_STRING_ARRAY,
        arrived_at=TimestampNTZType(),
    ),
    "news_scrapes": _schema(
        scrape_id=LongType(),
        **_get_column_types(ARTICLE_SCHEMA),
        scraped_at=TimestampNTZType()
    ),
    "deal_briefs": _schema(
        fetch_id=LongType(),
        type=_STRING,
        **_get_column_types(ARTICLE_SCHEMA),
        fetched_at=TimestampNTZType()
    ),
    "profile_files": _schema(
        file_no=LongType(),
        file_name=_STRING,
        crawled_at=TimestampNTZType(),
        body=_STRING,
    ),
    "profile_crawls": _schema(
        record_id=LongType(), crawl_date=DateType(), **_get_column_types(PROFILE_SCHEMA)
    ),
    "annotated_passages": _schema(
        passage_id=LongType(),
        text=_STRING,
        spans=ArrayType(
            _schema(start_char=IntegerType(), end_char=IntegerType(), label=_STRING)
        ),
        holdout=BooleanType(),
    ),
    "column_config": _schema(table_name=_STRING, column_name0=_STRING_ARRAY),
    "ledger_entries": _schema(
        belnr=_STRING,
        number=IntegerType(),
        not_show=IntegerType(),
        amount=_MONEY,
        posted_on=DateType(),
        memo=_STRING,
    ),
}
