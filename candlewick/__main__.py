from candlewick.cli import main

main()
